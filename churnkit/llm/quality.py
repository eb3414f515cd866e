"""Text quality from trusted good documents and unlabelled ones.

No document is known to be bad. The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning: the losses of good documents,
and what the unlabelled ones' losses leave after the good share among them is
taken out, which never counts below zero. That share, the class prior, is
estimated first from how far a plain classifier can thin out trusted documents
without thinning out the unlabelled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import map_texts, text_score
from churnkit.llm.labelled import held_out, sample_texts

#: Most trusted and unlabelled texts that are used for fitting.
TRUSTED_ROWS, UNLABELLED_ROWS = 6_000, 12_000
#: Documents from this score on are kept.
KEEP = 0.3
#: Quantiles at which each feature is cut; odd texts lie at the ends.
CUTS = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995)

FEATURES = ("characters", "letters", "capitals", "digits", "spaces", "marks inside words", "rare marks",
            "word length", "word length spread", "distinct words", "commonest word", "word repeated at once",
            "words with a mark", "line length", "repeated lines", "letter variety", "capital words",
            "mark after each word")


def features(text: str) -> list[float]:
    """What a text looks like, in the order of FEATURES; all 0 for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.bincount(np.minimum(codes, 255), minlength=256)
    n, total = len(codes), len(words)
    lower, upper = counts[97:123].sum() + counts[223:256].sum(), counts[65:91].sum() + counts[192:223].sum()
    digits, spaces = counts[48:58].sum(), counts[32] + counts[9:14].sum()
    usual = counts[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    lengths = np.fromiter(map(len, words), "i8", total)
    seen = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    ends = Counter(w[-1] for w in words)
    marks = {c: k for c, k in ends.items() if not c.isalnum()}
    shares = counts[97:123] / max(1, counts[97:123].sum())
    return [
        float(np.log1p(n)), (lower + upper) / n, upper / max(1, lower + upper), digits / n, spaces / n,
        usual / n, 1 - (lower + upper + digits + spaces + usual) / n,
        float(lengths.mean()), float(lengths.std()), len(seen) / total ** 0.9,
        max(seen.values()) / total, sum(a == b for a, b in zip(words, words[1:])) / total,
        sum(marks.values()) / total, float(np.log1p(n / len(lines))), 1 - len(set(lines)) / len(lines),
        float(-(shares[shares > 0] * np.log(shares[shares > 0])).sum()),
        sum(map(str.isupper, words)) / total, max(marks.values(), default=0) / total,
    ]


@dataclass
class QualityModel:
    """An additive model over cut features."""

    cuts: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of each row of features to be good, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(_cut(rows, self.cuts) @ self.weights, -30, 30)))


def _cut(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One column for each range of each feature, and one for the bias."""
    place = np.stack([np.searchsorted(c, rows[:, k], "right") for k, c in enumerate(cuts)], axis=1)
    out = np.zeros((len(rows), cuts.shape[0] * (cuts.shape[1] + 1) + 1), "f4")
    np.put_along_axis(out, place + np.arange(cuts.shape[0]) * (cuts.shape[1] + 1), 1, axis=1)
    out[:, -1] = 1
    return out


def fit_unlabelled(trusted: np.ndarray, unlabelled: np.ndarray,
                   count: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                   steps: int = 2_000, decay: float = 1e-5) -> QualityModel:
    """Minimise the non-negative risk.

    The prior is read off all unlabelled documents: ``count`` gets the cuts and
    weights of a plain classifier and rising levels, and tells how many of them
    score below the first level, from each level to the next, and from the last on.
    With fewer than two trusted rows, or no unlabelled one, there is nothing to
    learn, and every row scores 0.5.
    """
    if len(trusted) < 2 or not len(unlabelled):
        return QualityModel(np.zeros((trusted.shape[1], 1)), np.zeros(2 * trusted.shape[1] + 1), 0.5)
    cuts = np.quantile(np.r_[trusted, unlabelled], CUTS, axis=0).T
    good, mixed = _cut(trusted, cuts), _cut(unlabelled, cuts)
    # Fitted on every other trusted row, and the share read off the rest.
    plain = _descend(good[::2], mixed[::2], None, steps // 3, decay)
    scores = _plain_scores(trusted[1::2], cuts, plain)
    levels = np.unique(np.quantile(scores, np.linspace(0, 0.99, 100)))
    prior = good_share(scores, levels, count(cuts, plain, levels))
    return QualityModel(cuts, _descend(good, mixed, prior, steps, decay), prior)


def _plain_scores(rows: np.ndarray, cuts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores without the last digits, which depend on how many rows are scored at once."""
    return np.round((_cut(rows, cuts) @ weights).astype("f8"), 4)


def good_share(trusted: np.ndarray, levels: np.ndarray, counts: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good rows among the unlabelled, from trusted scores and counts of the others by level.

    Above any score lie at least as many unlabelled rows as their good share
    brings there; the tightest of these bounds counts, sampling error included.
    """
    good = 1 - np.searchsorted(np.sort(trusted), levels) / len(trusted)
    mixed = counts[::-1].cumsum()[::-1][1:] / counts.sum()
    error = np.sqrt(np.log(4 / doubt) / 2) * (len(trusted) ** -0.5 + counts.sum() ** -0.5)
    best = np.argmin((mixed + error) / good)
    return float(np.clip(mixed[best] / good[best], 0.01, 0.99))


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int, decay: float) -> np.ndarray:
    """Adam on the logistic loss; without a prior, trusted against unlabelled."""
    weights, mean, square = (np.zeros(good.shape[1], "f4") for _ in range(3))
    for step in range(1, steps + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ weights, -15, 15))) for x in (good, mixed))
        as_good, as_bad = good.T @ (p_good - 1) / len(good), good.T @ p_good / len(good)
        rest = mixed.T @ p_mixed / len(mixed)
        if prior is None:
            gradient = as_good + rest
        else:
            bad_risk = prior * np.log1p(-p_good).mean() - np.log1p(-p_mixed).mean()
            # Below zero the risk has been overfitted: step back from there.
            gradient = prior * as_good + rest - prior * as_bad if bad_risk >= 0 else prior * as_bad - rest
        gradient = gradient + decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit(docs: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS,
        unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel:
    """Fit on documents that are not held out: those labelled good, and any.

    The two parameters bound how many the weights are fitted on, chosen by a
    hash of their id; the class prior comes from all documents not held out.
    """
    work = lambda texts: {"features": [features(t) for t in texts]}
    trusted, unlabelled = (
        np.array(map_texts(sample_texts(docs, ids, rows), work, "features array<double>").toPandas()["features"].tolist(),
                 float).reshape(-1, len(FEATURES))
        for ids, rows in ((labels.where("quality = 1"), trusted_rows), (docs, unlabelled_rows)))

    def count(cuts: np.ndarray, weights: np.ndarray, levels: np.ndarray) -> np.ndarray:
        def level(texts: list[str]) -> list[float]:
            rows = np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))
            return np.searchsorted(levels, _plain_scores(rows, cuts, weights), "right").tolist()

        found = docs.where(~held_out()).select(text_score(level).cast("int").alias("level")) \
            .groupBy("level").agg(F.count("*").alias("documents")).collect()
        return np.bincount([r.level for r in found], [r.documents for r in found], minlength=len(levels) + 1)

    return fit_unlabelled(trusted, unlabelled, count)


def score_column(model: QualityModel) -> Column:
    """Quality, 0 to 1, of the column text."""
    def work(texts: list[str]) -> list[float]:
        return model.score(np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))).tolist()

    return text_score(work)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row of ``docs``.

    A null text and one without words have features of 0 and are scored like
    any other; repeated rows are scored alike; an empty table gives no rows.
    """
    return docs.select("doc_id", score_column(model).alias("score"))


def select_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` with a score of KEEP or more, as they are."""
    return docs.where(score_column(model) >= KEEP)
