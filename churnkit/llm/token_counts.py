"""Token counts of documents, kept in a cache that later runs reuse."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.arrow import map_texts, texts_by_id
from churnkit.llm.tokenizing import word_encoder
from churnkit.session import new_run_dir

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


def tokenizer_version(spark: SparkSession, path: str) -> str:
    """Digest of the vocabulary file and of the library that reads it."""
    import tokenizers

    with open(path, "rb") as fh:
        return hashlib.sha256(fh.read() + tokenizers.__version__.encode()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs``.

    Counts are looked up by a digest of the content and one of the tokenizer
    version. Contents without a stored count are encoded once each, however
    many documents share them, and appended to ``cache_dir``; without a folder
    a fresh cache is made for this run. Each document's content is the exact
    text, since any other normalisation would change counts; a null text is
    the empty text, of 0 bytes and 0 tokens. Repeated rows are all returned,
    other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    version = tokenizer_version(spark, tokenizer_path)
    run_dir = new_run_dir(spark, "token-counts")
    cache_dir = cache_dir or f"{run_dir}/cache"
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text.cast("binary"), 256)).alias("content")

    # The digests are needed three times; a narrow copy saves hashing again.
    docs.select("doc_id", content, F.octet_length(text).cast("long").alias("n_bytes")) \
        .write.parquet(f"{run_dir}/digests")
    digests = spark.read.parquet(f"{run_dir}/digests")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    stored = _stored(spark, cache_dir, version)
    # Each missing content is encoded for the first document that has it. Only
    # ids are compared, so a content shared by many rows stays one small row a
    # task, and the texts are dealt out by document.
    owners = digests.groupBy("content").agg(F.min("doc_id").alias("doc_id")) \
        .join(stored, "content", "left_anti")
    texts = texts_by_id(docs, content)
    misses = texts.join(owners, (texts.content == owners.content) & texts.doc_id.eqNullSafe(owners.doc_id),
                        "left_semi")

    def count(texts: list[str]) -> dict[str, list]:
        return {"n_tokens": [len(ids) // 4 for ids in word_encoder(tokenizer_path).encode(texts)]}

    map_texts(misses, count, "n_tokens bigint", keep=("content",)) \
        .distinct().select("content", F.lit(version).alias("tokenizer"), "n_tokens") \
        .write.mode("append").parquet(cache_dir)
    return digests.join(_stored(spark, cache_dir, version), "content").select("doc_id", "n_bytes", "n_tokens")


def _stored(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """One row per content, even if two runs have appended the same one."""
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version) \
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
