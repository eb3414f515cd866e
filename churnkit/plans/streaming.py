"""Streaming jobs over the scoring request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.plans.scoring import published_scorer
from churnkit.session import new_run_dir
from churnkit.sources.files import is_folder
from churnkit.sources.tables import table_path
from churnkit.streaming.latest_scores import current_scores, start_latest_scores
from churnkit.streaming.score_stream import (
    StreamLayout,
    request_stream,
    run_to_end,
    start_scoring,
    stored_predictions,
)


def _requests(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    # A table stored as part files is its own folder; a single file is picked by name.
    table = table_path(data_dir, "scoring_requests")
    where, pattern = (table, "*.parquet") if is_folder(spark, table) else (data_dir, "scoring_requests.parquet")
    return request_stream(spark, where, pattern=pattern, files_per_batch=files_per_batch)


def score_stream(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                 out_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Stream ``scoring_requests`` through the scorer until no input is left.

    Writes predictions and a quarantine under ``out_dir`` (a new run folder
    in the shared checkpoint folder by default) and returns the committed
    predictions. Re-running with the same ``out_dir`` resumes from the
    checkpoints and only scores files that arrived since. A backlog is taken
    in micro-batches of at most ``files_per_batch`` files.
    """
    layout = StreamLayout(out_dir or new_run_dir(spark, "score_stream"))
    scorer = published_scorer(spark, data_dir, bundle_id)
    run_to_end(start_scoring(_requests(spark, data_dir, files_per_batch), scorer, layout))
    return stored_predictions(spark, layout)


def latest_customer_scores(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                           out_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """The score of every customer's latest valid request, kept from the request stream.

    Re-running with the same ``out_dir`` merges only files that arrived since.
    """
    out_dir = out_dir or new_run_dir(spark, "latest_scores")
    scorer = published_scorer(spark, data_dir, bundle_id)
    run_to_end([start_latest_scores(_requests(spark, data_dir, files_per_batch), scorer, out_dir)])
    return current_scores(spark, out_dir)
