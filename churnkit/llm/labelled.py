"""Bounded, repeatable samples of documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A document is held out if its checksum is divisible by this.
HELD_OUT_OF = 5


def held_out(doc_id="doc_id"):
    """Whether a document is kept from fitting, decided by its id alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def sample_texts(docs: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """doc_id and text of ``rows`` documents among ``ids``, chosen by a hash of the id.

    The choice doesn't depend on partitions, and held-out documents are never
    in it. Only the bounded list of ids is sent to the tasks that read texts.
    """
    chosen = ids.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out()) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
