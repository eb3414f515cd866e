"""Toxicity of whole texts from a weighted pattern grammar.

Small transducers read the words of a clause one after another: a lexicon
marks insults, threats, targets, negations and words that report speech; the
following transducers turn an insult after a negation, in reported speech or
beside a target into marks of their own, and a threat at a target likewise.
Composed, they are one automaton, and a text is scored by the clauses that it
matches. Mark weights start from stated values and are fitted on labelled
texts, from which insults of other languages and slang are learnt as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import map_texts, text_score
from churnkit.llm.labelled import sample_texts

#: Stems that open a word of each kind; a final "$" asks for the whole word.
LEXICON = {
    "insult": "idiot moron imbecil stupid worthless pathetic disgusting loser$ losers$ scum trash$ clown$ clowns$ "
              "vermin filthy$ ugly$ retard dumbass bastard asshole bitch bullshit "
              "dummkopf arschloch abschaum wertlos abruti connard ordure$ salaud estúpid imbécil basura$ escoria",
    "threat": "kill$ murder$ destroy$ hurt$ stab$ shoot$ strangle$ beat$ burn$ töten umbringen tuer$ matar$",
    "target": "you$ your$ yours$ yourself$ u$ ur$ he$ she$ they$ them$ him$ her$ du$ dich$ ihr$ tu$ toi$ vous$ te$ usted$",
    "negation": "not$ never$ no$ isn$ aren$ wasn$ don$ doesn$ nobody$ nicht$ kein nie$ pas$ jamais$ nunca$",
    "report": "said$ says$ saying$ wrote$ writes$ called$ claims$ claimed$ quoted$ quote$ reported$ "
              "sagte$ schrieb$ dit$ écrit$ dijo$",
}
#: Where fitting starts: the log-odds that a clause with such a mark adds.
WEIGHTS = {"insult": 4.0, "directed insult": 5.0, "threat": 0.5, "directed threat": 4.0,
           "negated": 0.5, "reported": 1.0}
MARKS = tuple(WEIGHTS)
#: Documents from this score on are rejected.
REJECT = 0.5
#: Words over which a negation or a target reaches.
REACH = 3

#: Most labelled texts of each class that are used for fitting.
TOXIC_ROWS, CLEAN_ROWS = 4_000, 8_000
#: Least words that a learnt stem follows in toxic texts, also as a share of
#: these texts, and how much commoner it is in them.
SUPPORT, SUPPORT_SHARE, LIFT = 5, 0.01, 20

_WORD, _CLAUSE = re.compile(r"[^\W\d_]+"), re.compile(r"[.!?;:\n]+")


@dataclass
class Transducer:
    """Rewrites marks; what has no rule passes and leads to the state ``rest`` names."""

    rules: dict[tuple[object, str], tuple[object, str]]
    rest: dict[object, object] = field(default_factory=dict)
    start: object = 0

    def step(self, state: object, mark: str) -> tuple[object, str]:
        return self.rules.get((state, mark)) or (self.rest.get(state, state), mark)


def within_reach(opens: str, changes: dict[str, str]) -> Transducer:
    """After the mark ``opens``, the next REACH words' marks change."""
    rules: dict = {(k, opens): (REACH, opens) for k in range(REACH + 1)}
    rules |= {(k, a): (k - 1, b) for k in range(1, REACH + 1) for a, b in changes.items()}
    return Transducer(rules, {k: max(0, k - 1) for k in range(REACH + 1)})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does ``first`` and then ``second`` in a single step."""
    marks = {*LEXICON, *MARKS, ""}
    start = (first.start, second.start)
    rules, open_states = {}, [start]
    seen = {start}
    while open_states:
        state = open_states.pop()
        for mark in marks:
            a, between = first.step(state[0], mark)
            b, out = second.step(state[1], between)
            rules[state, mark] = (a, b), out
            if (a, b) not in seen:
                seen.add((a, b))
                open_states.append((a, b))
    return Transducer(rules, start=start)


NEGATION = within_reach("negation", {"insult": "negated", "threat": "negated"})
REPORT = Transducer({(0, "report"): (1, "report"), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")})
TARGET = within_reach("target", {"insult": "directed insult", "threat": "directed threat"})
#: A threat whose target follows it, as in "kill you".
AIM = within_reach("threat", {"target": "directed threat"})
GRAMMAR = compose(compose(compose(NEGATION, REPORT), TARGET), AIM)


class Grammar:
    """The lexicon, with learnt insults, in front of the composed transducers."""

    def __init__(self, learnt: list[str] = ()) -> None:
        entries = [(stem, kind) for kind, stems in LEXICON.items() for stem in stems.split()]
        self._stems: dict[str, list[tuple[str, str]]] = {}
        for stem, kind in [*entries, *((s, "insult") for s in learnt)]:
            self._stems.setdefault(stem.rstrip("$")[:4], []).append((stem, kind))
        self._triggers = {head for head, found in self._stems.items() if any(k in ("insult", "threat") for _, k in found)}
        self._short = {head for head in self._stems if len(head) < 4}

    def mark(self, word: str) -> str:
        for stem, kind in self._stems.get(word[:4], ()):
            if word == stem[:-1] if stem[-1] == "$" else word.startswith(stem):
                return kind
        return ""

    def clauses(self, text: str) -> Counter:
        """How often the clauses of the text bear each mark."""
        text = text.lower()
        found: Counter = Counter()
        triggers = self._triggers
        if not any(w[:4] in triggers for w in _WORD.findall(text)):
            return found
        for clause in _CLAUSE.split(text):
            words = _WORD.findall(clause)
            if any(w[:4] in triggers for w in words):
                state, marks = GRAMMAR.start, Counter()
                for word in words:
                    state, mark = GRAMMAR.step(state, self.mark(word))
                    marks[mark] += 1
                if "directed threat" in marks:
                    del marks["threat"]
                found.update({m: marks[m] for m in MARKS if marks[m]})
        return found

    def features(self, text: str) -> list[float]:
        """Presence of each mark, growing slowly with how often it stands in clauses."""
        found = self.clauses(text)
        return [1 + math.log(found[m]) if found[m] else 0.0 for m in MARKS]


@dataclass
class ToxicityModel:
    """Weights of marks and the learnt insults."""

    weights: list[float]
    bias: float
    learnt: list[str]


def fit(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> ToxicityModel:
    """Fit on labelled documents that are not held out.

    ``toxic_rows`` and ``clean_rows`` bound how many are used, chosen by a hash
    of their id. Without labels of both classes the stated weights remain.
    """
    toxic = sample_texts(docs, labels.where("toxic = 1"), toxic_rows)
    clean = sample_texts(docs, labels.where("toxic = 0"), clean_rows)
    both = toxic.withColumn("toxic", F.lit(1)).unionByName(clean.withColumn("toxic", F.lit(0)))
    learnt = _learnt_insults(both)

    def features(texts: list[str]) -> dict[str, list]:
        grammar = Grammar(learnt)
        return {"marks": [grammar.features(t) for t in texts]}

    rows = map_texts(both, features, "marks array<double>", keep=("toxic",)).toPandas()
    weights = np.array([*WEIGHTS.values(), -3.0])
    if rows["toxic"].nunique() == 2:
        x = np.c_[np.stack(rows["marks"]), np.ones(len(rows))]
        weights = _fitted(x, rows["toxic"].to_numpy(float), weights)
    return ToxicityModel(weights[:-1].tolist(), float(weights[-1]), learnt)


def _fitted(x: np.ndarray, y: np.ndarray, start: np.ndarray, pull: float = 0.5) -> np.ndarray:
    """Logistic regression that is pulled towards the starting weights."""
    weights = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + pull * (weights - start)
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + pull * np.eye(len(start)), gradient)
    return weights


def _learnt_insults(texts: DataFrame) -> list[str]:
    """Word stems that are far commoner in toxic texts than in clean ones.

    An insult stands after ever other words, while a word of a text that was
    copied keeps its neighbour; so support counts neighbours, not texts.
    """
    def stems(batch: list[str]) -> dict[str, list]:
        found = []
        for text in batch:
            words, first = _WORD.findall(text.lower()), {}
            for before, word in zip(["", *words], words):
                if word not in first:
                    for k in range(4, min(len(word), 8) + 1):
                        first.setdefault(word[:k], before)
                    first.setdefault(word, before)
            found.append([f"{stem} {before}" for stem, before in first.items() if 4 <= len(stem) <= 8])
        return {"stems": found}

    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return []
    part = F.split("stem", " ")
    counts = map_texts(texts, stems, "stems array<string>", keep=("toxic",)) \
        .select("toxic", F.explode("stems").alias("stem")) \
        .select("toxic", part[0].alias("stem"), F.when(F.col("toxic") == 1, part[1]).alias("before")) \
        .groupBy("stem", "before").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")) \
        .groupBy("stem").agg(F.count("before").alias("support"), F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    lift = (F.col("toxic") / sizes[1]) / ((F.col("n") - F.col("toxic") + 1) / sizes[0])
    found = {r.stem: r.toxic for r in counts.where((F.col("support") >= max(SUPPORT, SUPPORT_SHARE * sizes[1])) & (lift >= LIFT)).collect()}
    # Of stems that continue each other, the longest that loses few texts.
    shortest = [s for s in found if s[:-1] not in found]
    out = []
    for stem in shortest:
        while longer := [s for s in found if len(s) == len(stem) + 1 and s.startswith(stem)
                         and found[s] >= 0.9 * found[stem]]:
            stem = longer[0]
        out.append(stem)
    return sorted(out)


def score_column(model: ToxicityModel) -> Column:
    """Toxicity, 0 to 1, of the column text."""
    def work(texts: list[str]) -> list[float]:
        grammar = Grammar(model.learnt)
        odds = np.array([grammar.features(t) for t in texts]).reshape(-1, len(MARKS)) @ np.array(model.weights)
        return (1 / (1 + np.exp(-np.clip(odds + model.bias, -30, 30)))).tolist()

    return text_score(work)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every row of ``docs``.

    A null or empty text has no clause and gets the score of a text without
    any mark, as other clean texts do. Repeated rows are scored alike; an empty
    table gives no rows.
    """
    return docs.select("doc_id", score_column(model).alias("score"))


def select_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` with a score below REJECT, as they are."""
    return docs.where(score_column(model) < REJECT)
