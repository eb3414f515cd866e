"""Small helpers for jobs that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handed to a per-batch function at once.
CHUNK_BYTES = 4 << 20


def texts_by_id(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and text alone; a missing text counts as the empty text."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def map_texts(docs: DataFrame, work: Callable[[list[str]], dict[str, list]], schema: str,
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add what ``work`` gives for lists of texts to the ``keep`` columns.

    ``docs`` has a text column without nulls. Batches are cut so that a call
    gets about CHUNK_BYTES of text, one text at least; rows keep their order
    within a task and none is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held = 0, 0
            sizes = pa.compute.binary_length(batch.column("text")).to_pylist()
            for stop, size in enumerate(sizes, 1):
                held += size
                if held >= CHUNK_BYTES or stop == len(sizes):
                    part = batch.slice(start, stop - start)
                    made = work(part.column("text").to_pylist())
                    yield pa.RecordBatch.from_pydict(
                        {**{c: part.column(c) for c in keep}, **made})
                    start, held = stop, 0

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(run, f"{kinds}, {schema}")


def text_score(work: Callable[[list[str]], list[float]]) -> Column:
    """A column of scores that ``work`` gives for lists of texts; a null text is empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(work(texts.tolist()), dtype="float64")

    return scored(F.coalesce("text", F.lit("")))
