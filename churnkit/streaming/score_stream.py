"""Score scoring requests as they arrive.

The request files are read as a stream with the declared schema, oldest file
first. Each row is decided on its own (defaults, validation, the published
scorer), so the stream needs no state, window or watermark and late rows are
scored like any other. One query reads the source once and writes every row
to a file sink partitioned by outcome: valid rows with their predictions
under ``outcome=predictions``, rejected rows with their reasons under
``outcome=quarantine``. The file sink commits each micro-batch in its own
log and the query keeps its progress in a checkpoint, so stopping and
restarting neither drops nor repeats output rows; readers go through the
sink's log, so files of an unfinished batch are never read.

The scorer is loaded once when the job starts and compiled into the
query's expressions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnkit.functions.scorer import LinearScorer
from churnkit.operators.scoring import batch_results, predictions_of, rejects_of
from churnkit.sources.tables import RESULT_SCHEMA, SCORING_REQUEST_SCHEMA


@dataclass
class StreamLayout:
    """Where a scoring stream keeps its outputs and progress."""

    root: str

    @property
    def results(self) -> str:
        return os.path.join(self.root, "results")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)


def request_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Scoring requests arriving as Parquet files in ``source_dir``."""
    reader = (
        spark.readStream.schema(SCORING_REQUEST_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def start_scoring(requests: DataFrame, scorer: LinearScorer, layout: StreamLayout,
                  available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the scoring query over one request stream."""
    writer = (
        batch_results(requests, scorer).writeStream.format("parquet")
        .option("path", layout.results)
        .option("checkpointLocation", layout.checkpoint("results"))
        .partitionBy("outcome")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return [writer.start()]


def run_to_end(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination(timeout_seconds)
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def _committed(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(layout.results)


def stored_predictions(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Predictions committed by the file sink (only committed files are read)."""
    return predictions_of(_committed(spark, layout))


def stored_rejects(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Rejected requests as sent, with their reasons, as committed by the file sink."""
    return rejects_of(_committed(spark, layout))
