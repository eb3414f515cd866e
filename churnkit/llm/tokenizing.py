"""Whole-text encoding with a word memo, for tokenizers files.

A BPE tokenizer splits a text into words first and merges inside each word
only, so a distinct word needs to be encoded once per worker. Texts whose
white space makes the word borders depend on more than the word itself are
encoded whole by the tokenizers library.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable

import numpy as np

#: Words in each of a memo's two generations (about 200 bytes a word).
MEMO_WORDS = 300_000
#: Letters that are split into words at once, unless a text is longer; words take ten times the room of letters.
PART_LETTERS = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``encode`` returns each text's ids as little-endian unsigned 32-bit bytes;
    None counts as the empty text and gives no ids.
    """

    def __init__(self, path: str, memo_words: int = MEMO_WORDS) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        #: Number of ids, added tokens included.
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
        self._inner = WordMemo(memo_words, self._encode_words)
        self._first = WordMemo(memo_words, self._encode_words)
        self._added = [t["content"] for t in spec["added_tokens"]]
        self._spaces_dropped = _drops_spaces(spec)
        self._lower_cases = self._spaces_dropped and _lower_cases(spec)
        if self._spaces_dropped:
            self._irregular = None
        elif _is_plain_byte_level(spec):
            # A space opens the next word unless it lies inside a longer run.
            self._irregular = re.compile(r" (?:(?<=\s )\s|\Z(?<=\s ))")
        else:
            self._irregular = re.compile("")
        self._latin = _LatinWords(spec) if self._lower_cases or _is_plain_byte_level(spec) else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out: list[bytes] = []
        start = held = 0
        for stop, text in enumerate(texts, 1):
            held += len(text or "")
            if held >= PART_LETTERS or stop == len(texts):
                out += self._encode_part(texts[start:stop])
                start, held = stop, 0
        return out

    def _encode_part(self, texts: list[str | None]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        split: dict[int, list[str]] = {}
        for i, text in enumerate(texts):
            if not text:
                continue
            folded = _lower_latin(text) if self._lower_cases else text
            if any(a in folded for a in self._added) or self._irregular and self._irregular.search(folded):
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
                out[i] = np.array(ids, "<u4").tobytes()
            else:
                split[i] = (folded.replace("\n", " ") if self._spaces_dropped else folded).split(" ")
        first = [b""] * len(split)
        if not self._spaces_dropped:
            first = [ids for ids, in self._first.look_up([[words.pop(0)] for words in split.values()])]
        for i, start, ids in zip(split, first, self._inner.look_up(split.values(), "" if self._spaces_dropped else " ")):
            out[i] = b"".join([start, *ids])
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        known = dict(self._latin.encode(words)) if self._latin else {}
        rest = [w for w in words if w not in known] if known else words
        encoded = self._tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
        owner = np.array(encoded.word_ids, "i8")
        ends = np.searchsorted(owner, np.arange(1, len(rest) + 1))
        known.update(zip(rest, _cut(np.array(encoded.ids, "<u4"), ends)))
        return [known[w] for w in words]


class _LatinWords:
    """Encodes words of Latin letters and common marks many at a time.

    Such a word is divided where letters and marks meet and nowhere else, so no
    pattern needs to be searched in it, and its first id, or the last one of
    each part, shows where it begins or ends.
    """

    #: Marks that never belong to letters; the apostrophe can.
    MARKS = re.escape("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

    def __init__(self, spec: dict) -> None:
        from tokenizers import Tokenizer

        suffix = spec["model"].get("end_of_word_suffix")
        self._ends = bool(suffix)
        self._words = re.compile(("" if suffix else " ") + f"[{self.LETTERS}{self.MARKS}]+")
        self._borders = re.compile(f"(?<=[{self.LETTERS}])(?=[{self.MARKS}])|(?<=[{self.MARKS}])(?=[{self.LETTERS}])")
        parts = [{"type": "Split", "pattern": {"String": mark}, "behavior": kind, "invert": False}
                 for mark, kind in (("\0", "Removed"), (" ", "Removed" if suffix else "MergedWithNext"))]
        letters = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
        self._tokenizer = Tokenizer.from_str(json.dumps(spec | {
            "added_tokens": [], "normalizer": None, "post_processor": None, "truncation": None, "padding": None,
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [*parts, letters]}}))
        vocabulary = spec["model"]["vocab"]
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[i for piece, i in vocabulary.items() if (piece.endswith(suffix) if suffix else piece[0] == "Ġ")]] = True

    def encode(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Each word of letters and marks with its ids."""
        words = list(filter(self._words.fullmatch, words))
        if not words:
            return ()
        joined = self._borders.sub("\0", " ".join(words).lower() if self._ends else "".join(words))
        ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        edges = np.flatnonzero(self._edge[ids])
        if self._ends:
            parts = np.fromiter((w.count("\0") for w in joined.split(" ")), "i8", len(words)) + 1
            ends = edges[np.cumsum(parts) - 1] + 1
        else:
            ends = np.r_[edges[1:], len(ids)]
        return zip(words, _cut(ids, ends), strict=True)


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids between consecutive ends as bytes."""
    data, ends = ids.tobytes(), [0, *(ends * 4).tolist()]
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _lower_latin(text: str) -> str:
    """The text in lower case if all its letters are Latin; the case of others can depend on their neighbours."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


class WordMemo:
    """What distinct words encode to, in two generations.

    When the young generation is full it becomes the old one, and words still
    in use move back from there, so memory stays bounded and frequent words
    are encoded once.
    """

    def __init__(self, words: int, encode) -> None:
        self._limit, self._encode = words, encode
        self._young: dict[str, object] = {}
        self._old: dict[str, object] = {}

    def look_up(self, texts: Iterable[list[str]], prefix: str = "") -> list[list]:
        """What each word of each text encodes to; ``prefix`` is put before each."""
        self._renew()
        found = [list(map(self._young.get, words)) for words in texts]
        gaps = [[k for k, known in enumerate(ids) if known is None] for ids in found]
        self._add({words[k] for words, at in zip(texts, gaps) for k in at}, prefix)
        for words, ids, at in zip(texts, found, gaps):
            for k in at:
                ids[k] = self._young[words[k]]
        return found

    def learn(self, texts, prefix: str = "") -> dict:
        """A mapping that holds every word of ``texts``; ``prefix`` is put before each."""
        self._renew()
        new: set[str] = set()
        for words in texts:
            new.update(set(words).difference(self._young))
        self._add(new, prefix)
        return self._young

    def _renew(self) -> None:
        if len(self._young) > self._limit:
            self._old, self._young = self._young, {}

    def _add(self, new: set[str], prefix: str) -> None:
        young, old = self._young, self._old
        if old:
            kept = new.intersection(old)
            young.update((w, old[w]) for w in kept)
            new -= kept
        unseen = list(new)
        for start in range(0, len(unseen), 20_000):
            part = unseen[start:start + 20_000]
            young.update(zip(part, self._encode([prefix + w for w in part] if prefix else part)))


def _is_plain_byte_level(spec: dict) -> bool:
    pre = spec["pre_tokenizer"] or {}
    return (spec["normalizer"] is None and spec["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", False) and not pre.get("add_prefix_space", True))


def _lower_cases(spec: dict) -> bool:
    """Letters are lower-cased, and Latin ones are not changed in other ways."""
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    return bool(spec["model"].get("end_of_word_suffix")) and {"type": "Lowercase"} in steps and all(
        s["type"] in ("NFC", "Lowercase") or s.get("pattern") == {"Regex": r"\s+"} for s in steps)


def _drops_spaces(spec: dict) -> bool:
    """White space separates words and is dropped, so each word stands alone."""
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    first = steps[0] if steps else {}
    pattern = (first.get("pattern") or {}).get("Regex", "")
    keeps_space = re.search(r"(?<!\^)\\s| ", pattern)
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert")) \
        and not keeps_space


@functools.lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a file, kept between tasks."""
    return WordEncoder(path)
