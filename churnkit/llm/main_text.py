"""The main text of web pages, without menus, notices, adverts and comments.

A page is a tree of blocks with texts as leaves. Each node is either part of
the main text or not; how it looks (tag, class words, length, share of links)
speaks for one of them, and parents and children agree more or less, by
potentials learnt from labelled pages. Messages passed up and down the tree
give the exact probability of each leaf. So a short line inside an article is
kept, although it looks like a line of a menu.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import map_texts
from churnkit.llm.example_pages import labelled_pages
from churnkit.llm.page_tree import CONTROLS, PageTree


class Forest:
    """The nodes of many pages in one set of arrays, by depth for passing messages."""

    def __init__(self, trees: list[PageTree]) -> None:
        starts = np.cumsum([0, *(len(t.tags) for t in trees)])
        self.parents = np.concatenate([np.array(t.parents) + start for t, start in zip(trees, starts)])
        depths = np.concatenate([t.depths for t in trees])
        order = np.argsort(depths, kind="stable")
        #: Nodes below the roots, from the first depth on.
        self.levels = np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max() + 1)))[1:]
        self.leaf = np.array([bool(text) for t in trees for text in t.texts])
        self.size = len(self.parents)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Each node's value with those of all nodes below it."""
        total = values.astype("f8")
        for nodes in reversed(self.levels):
            np.add.at(total, self.parents[nodes], total[nodes])
        return total

    def marginals(self, scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each node is main text, and of each (parent, child) pair of states.

        ``scores`` are the log-odds of single nodes, ``pairs[leaf, parent, child]`` the
        potentials between neighbours.
        """
        belief = np.stack([np.zeros(self.size), scores], 1)
        sent = np.zeros((self.size, 2))
        edge = pairs[self.leaf.astype(int)]
        for nodes in reversed(self.levels):
            sent[nodes] = np.logaddexp(belief[nodes, None, 0] + edge[nodes, :, 0], belief[nodes, None, 1] + edge[nodes, :, 1])
            np.add.at(belief, self.parents[nodes], sent[nodes])
        joint = np.zeros((self.size, 2, 2))
        for nodes in self.levels:
            above = belief[self.parents[nodes]] - sent[nodes]
            joint[nodes] = above[:, :, None] + edge[nodes] + belief[nodes, None, :]
            belief[nodes] = np.logaddexp(joint[nodes, 0], joint[nodes, 1])
        joint = np.exp(joint - np.logaddexp(belief[:, 0], belief[:, 1])[:, None, None])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700))), joint


class MainTextModel:
    """Potentials learnt from labelled pages: (html, texts of its main blocks)."""

    def __init__(self, labelled: Iterable[tuple[str, list[str]]], steps: int = 200, decay: float = 1e-3) -> None:
        self._numbers: dict[str, int] = {}
        pages = [(PageTree(page), set(main)) for page, main in labelled]
        trees = [tree for tree, _ in pages]
        forest = Forest(trees)
        rows, features = self._features(trees, forest, learn=True)
        main = forest.sums(np.array([text in wanted for tree, wanted in pages for text in tree.texts])) > 0
        below = np.concatenate(forest.levels)
        seen = np.zeros((forest.size, 2, 2))
        seen[below, main[forest.parents[below]].astype(int), main[below].astype(int)] = 1

        # Ascend the likelihood of the labels; the step of each weight adapts to its gradients.
        count = len(self._numbers)
        weights, mean, square = np.zeros(count + 8), np.zeros(count + 8), np.zeros(count + 8)
        for step in range(1, steps + 1):
            self._weights, self._pairs = weights[:count], weights[count:].reshape(2, 2, 2)
            chance, joint = forest.marginals(np.bincount(rows, self._weights[features], forest.size), self._pairs)
            joint[forest.parents == np.arange(forest.size)] = 0
            off = seen - joint
            slope = np.r_[np.bincount(features, (main - chance)[rows], count),
                          off[~forest.leaf].sum(0).ravel(), off[forest.leaf].sum(0).ravel()] / len(trees) - decay * weights
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            weights = weights + 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def main_blocks(self, pages: list[str]) -> list[list[str]]:
        """The texts of each page's main blocks, in order."""
        if not pages:
            return []
        trees = [PageTree(page) for page in pages]
        forest = Forest(trees)
        rows, features = self._features(trees, forest)
        chance, _ = forest.marginals(np.bincount(rows, self._weights[features], forest.size), self._pairs)
        kept = iter((chance >= 0.5).tolist())
        return [[text for text, main in zip(tree.texts, kept) if text and main] for tree in trees]

    def _features(self, trees: list[PageTree], forest: Forest, learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(node, feature) for everything that is known of each node; features unseen in training are left out."""
        letters = np.array([len(text) for tree in trees for text in tree.texts])
        linked = np.concatenate([tree.linked for tree in trees])
        ends = np.array([text[-1:] in (".", "!", "?") for tree in trees for text in tree.texts])
        length = np.ceil(np.log2(1 + forest.sums(letters))).astype(int).tolist()
        links = np.ceil(4 * np.minimum(1, forest.sums(linked) / np.maximum(1, forest.sums(letters)))).astype(int).tolist()
        sentences = np.ceil(np.log2(1 + forest.sums(ends))).astype(int).tolist()
        number = (lambda f: self._numbers.setdefault(f, len(self._numbers))) if learn else self._numbers.get
        known = functools.cache(lambda *looks: [n for n in map(number, _described(*looks)) if n is not None])
        found = [known(tag, names, bool(text), length[k], links[k], sentences[k]) for k, (tag, names, text) in enumerate(
            node for tree in trees for node in zip(tree.tags, tree.names, tree.texts))]
        return np.repeat(np.arange(forest.size), list(map(len, found))), np.array([n for part in found for n in part], "i8")


def _described(tag: str, names: tuple[str, ...], leaf: bool, length: int, links: int, sentences: int) -> list[str]:
    kind = "text" if leaf else "block"
    return [kind, f"{kind} in {tag}" if leaf else tag, *(f".{name}" for name in names), f"{kind} length {length}",
            f"{kind} links {links}", f"{kind} sentences {sentences}", *(["control"] if tag in CONTROLS else [])]


@functools.cache
def default_model() -> MainTextModel:
    """A model trained on the example pages."""
    return MainTextModel(labelled_pages(280))


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """page_id, url, the main text of each page and its length in letters.

    ``pages`` has page_id, url and html; a missing html counts as empty. Blocks
    are joined by line ends in page order. A page without main text has the
    empty text, repeated rows are kept, other columns are left out, and an empty
    table gives no rows.
    """
    model = model or default_model()

    def work(pages: list[str]) -> dict[str, list]:
        texts = ["\n".join(blocks) for blocks in model.main_blocks(pages)]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return map_texts(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text")), work,
                     "text string, n_chars bigint", keep=("page_id", "url"))
