"""Compression-like fingerprints of documents.

A text is parsed into dictionary phrases as a Lempel-Ziv compressor does: each
phrase is the shortest stretch not seen before. Texts that compress well
together share phrases, so the smallest hashes of the phrase set make a
signature whose overlap estimates how alike two texts are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import texts_by_id
from churnkit.llm.hashing import stretch_hashes

#: Hashes in a signature; shorter texts keep all of theirs, which is exact.
SIGNATURE = 128
#: Documents in each range that one task walks through in order, and the most
#: ranges that quantiles of doc_id can tell apart; beyond it, ranges grow.
ROWS_PER_RANGE, MOST_RANGES = 2_000, 5_000

RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def phrase_ends(text: str, known: list[int] = ()) -> list[int]:
    """Where the phrases of ``text`` end; a last, repeated phrase counts too.

    ``known`` are the first ends, if another text with the same beginning has
    been parsed; parsing goes on from there.
    """
    ends = list(known)
    seen = {text[a:b] for a, b in zip([0, *ends], ends)}
    add, start = seen.add, ends[-1] if ends else 0
    for stop in range(start + 1, len(text) + 1):
        phrase = text[start:stop]
        if phrase not in seen:
            add(phrase)
            ends.append(stop)
            start = stop
    if start < len(text):
        ends.append(len(text))
    return ends


def signature(text: str, ends: list[int] | None = None) -> np.ndarray:
    """The smallest distinct phrase hashes, ascending; empty for the empty text."""
    if not text:
        return np.zeros(0, "<u4")
    ends = np.array(phrase_ends(text) if ends is None else ends)
    hashes = stretch_hashes(text, np.r_[0, ends[:-1]], ends)
    return np.unique((hashes >> np.uint64(32)).astype("<u4"))[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:SIGNATURE]
    return float(np.isin(union, np.intersect1d(a, b)).sum() / len(union))


def as_string(values: np.ndarray) -> str:
    return base64.b64encode(values.tobytes()).decode()


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by as much of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with two others.

    The documents stand in descending order of doc_id, and after the last
    comes the first. For each one: its own fingerprint, that of its edited
    text (the second half taken from the next document), and the likeness to
    the edited text's and to the next document's fingerprint. A null text is
    the empty text. Rows with equal doc_id follow each other by text, a null
    doc_id comes last; a lone document is its own next one. An empty table
    gives no rows.
    """
    rows = texts_by_id(docs)
    ranges = min(MOST_RANGES, -(-rows.count() // ROWS_PER_RANGE))
    # These are ids of the table and include the smallest, so no range is empty.
    bounds = rows.agg(F.percentile_approx("doc_id", [k / max(1, ranges) for k in range(ranges)] or [0.0],
                                          10_000)).first()[0] or []
    bounds = sorted(set(bounds), reverse=True)
    ranges = max(1, len(bounds))
    above = F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b > F.col("doc_id"))
    place = F.when(F.col("doc_id").isNull(), ranges - 1).otherwise(F.size(above)).cast("int")
    placed = rows.withColumn("place", place).withColumn("ahead", F.lit(False))

    # Each range also gets the first document of the one that follows it.
    first = F.max(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text")).alias("first")
    heads = placed.groupBy("place").agg(first).select(
        "first.doc_id", "first.text", ((F.col("place") + ranges - 1) % ranges).alias("place"),
        F.lit(True).alias("ahead"))
    return placed.unionByName(heads).repartition(ranges, "place") \
        .sortWithinPartitions("place", "ahead", F.desc("doc_id"), F.desc("text")).mapInArrow(_walk, RESULT)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the row after it; the last row of a range only serves the one before."""
    last = None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            out = []
            part = batch.slice(start, 500)
            for doc_id, text, place in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "place"))):
                ends = phrase_ends(text)
                own = signature(text, ends)
                if last is not None and last[2] == place:
                    out.append(_compared(*last, text, own))
                last = doc_id, text, place, own, ends
            if out:
                names = [c.split(" ")[0] for c in RESULT.split(", ")]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def _compared(doc_id: int | None, text: str, _place: int, own: np.ndarray, ends: list[int], after: str,
              after_own: np.ndarray) -> tuple:
    changed = edited(text, after)
    # Both texts begin alike, so their first phrases are the same.
    alike = [e for e in ends if e < len(text) - len(text) // 2]
    changed_own = signature(changed, phrase_ends(changed, alike))
    return (doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), as_string(own), as_string(changed_own),
            likeness(own, changed_own), likeness(own, after_own))
