"""Corpus jobs over the tables of a folder: each applies one operator to a
whole table and returns one row per document, piece or match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (
    fingerprints,
    neighbours,
    packing,
    quality,
    sharding,
    similarity_join,
    token_counts,
    token_files,
    toxicity,
)
from churnkit.llm.arrow import map_texts, texts_by_id
from churnkit.llm.labelled import held_out
from churnkit.llm.main_text import extract_main_text
from churnkit.llm.piece_codec import piece_codec
from churnkit.llm.tokenizing import tokenizer_file
from churnkit.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document looks, learnt from trusted and unlabelled ones."""
    docs = _table(spark, data_dir, "documents")
    return _judged(quality.score(docs, quality.fit(docs, _table(spark, data_dir, "labels"))), quality.KEEP)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is by the pattern grammar."""
    docs = _table(spark, data_dir, "documents")
    return _judged(toxicity.score(docs, toxicity.fit(docs, _table(spark, data_dir, "labels"))), toxicity.REJECT)


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into windows of 4,096 tokens, related documents together."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)


def stored_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files and list what they hold."""
    out_dir = f"{new_run_dir(spark, 'token-files')}/tokens"
    token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  end_id=0, out_dir=out_dir)
    return token_files.read_token_files(spark, out_dir)


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of largest cosine for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return similarity_join.near_duplicates(_table(spark, data_dir, "documents"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document."""
    return fingerprints.fingerprint_documents(_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document in SentencePiece ids, decode them, and give digests of both."""
    import hashlib

    path = tokenizer_file("piece_bpe_32k.model")

    def work(texts: list[str]) -> dict[str, list]:
        codec = piece_codec(path)
        ids = codec.encode(texts)
        return {"n_tokens": [len(i) for i in ids],
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids]}

    return map_texts(texts_by_id(_table(spark, data_dir, "documents")), work,
                     "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the corpus into eight shards of equal row counts, equal texts together."""
    shards = sharding.assign_shards(_table(spark, data_dir, "documents"), n_shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))
