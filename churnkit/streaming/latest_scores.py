"""One current churn score per customer, kept up to date from the request stream.

Customers are dealt to a fixed number of buckets, each stored in a folder of its
own. A micro-batch is scored and stored, then merged into the buckets of its
customers; other buckets keep their files. A small table lists the current
folder of each bucket, and its newest version is what readers see. The merge
keeps the largest of (sent_at, received_at, request_id, score), so late,
replayed and repeated batches lead to the same scores, and a restart after a
failure may safely repeat its last batch.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.functions.scorer import LinearScorer
from churnkit.operators.scoring import batch_results, rejects_of
from churnkit.sources.files import latest_table, materialize_table
from churnkit.sources.tables import RESULT_SCHEMA

#: What decides which score is current, in this order, and what goes with it.
_NEWEST = ("sent_at", "received_at", "request_id", "churn_probability", "will_churn", "threshold", "model_name")
_SCORES = ("customer_ref string, sent_at timestamp, received_at timestamp, request_id bigint, "
           "churn_probability double, will_churn boolean, threshold double, model_name string")
_FOLDERS = "bucket int, folder string"
#: Buckets that customers are dealt to unless another number is given.
BUCKETS = 32


def newest_per_customer(scores: DataFrame) -> DataFrame:
    """The score of each known customer's latest request."""
    return scores.where(F.col("customer_ref").isNotNull()) \
        .groupBy("customer_ref").agg(F.max(F.struct(*_NEWEST)).alias("newest")).select("customer_ref", "newest.*")


def start_latest_scores(requests: DataFrame, scorer: LinearScorer, root: str, buckets: int = BUCKETS) -> StreamingQuery:
    """Bring the current scores under ``root`` up to date with all requests that wait.

    ``buckets`` counts when the scores are first stored; about 1 GB in each is a good size.
    """
    current, results = os.path.join(root, "current"), os.path.join(root, "results")

    def merge(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        scored = materialize_table(batch_results(batch, scorer, keep=("sent_at", "received_at")), results)
        folders = _folders(spark, root)
        valid = newest_per_customer(scored.where(F.col("outcome") == "predictions")) \
            .withColumn("bucket", F.pmod(F.xxhash64("customer_ref"), F.lit(len(folders))).cast("int"))
        touched = [r.bucket for r in valid.select("bucket").distinct().collect()]
        if not touched:
            return
        known = _stored(spark, [folders[b] for b in touched if folders[b]]) \
            .withColumn("bucket", F.pmod(F.xxhash64("customer_ref"), F.lit(len(folders))).cast("int"))
        target = os.path.join(root, "scores", f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        known.unionByName(valid).groupBy("bucket", "customer_ref").agg(F.max(F.struct(*_NEWEST)).alias("newest")) \
            .select("bucket", "customer_ref", "newest.*").repartition("bucket").write.partitionBy("bucket").parquet(target)
        folders |= {b: os.path.join(target, f"bucket={b}") for b in touched}
        materialize_table(spark.createDataFrame(sorted(folders.items()), _FOLDERS).coalesce(1), current)

    try:
        _folders(requests.sparkSession, root)
    except FileNotFoundError:
        materialize_table(requests.sparkSession.createDataFrame([(b, None) for b in range(buckets)], _FOLDERS).coalesce(1), current)
    return requests.writeStream.foreachBatch(merge).trigger(availableNow=True) \
        .option("checkpointLocation", os.path.join(root, "_checkpoint")).start()


def _folders(spark: SparkSession, root: str) -> dict[int, str | None]:
    """The current folder of each bucket, None while it is empty."""
    return {r.bucket: r.folder for r in latest_table(spark, os.path.join(root, "current")).collect()}


def _stored(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_SCORES).parquet(*folders) if folders else spark.createDataFrame([], _SCORES)


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """The current score of every customer."""
    return _stored(spark, list(filter(None, _folders(spark, root).values()))).drop("received_at")


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests as sent, with their reasons; replays are listed once."""
    return rejects_of(spark.read.schema(RESULT_SCHEMA).parquet(os.path.join(root, "results", "v*"))).distinct()
