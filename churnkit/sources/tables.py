"""Declared schemas and readers of the retention tables.

Every table is read with its declared schema so a drifted file fails loudly
instead of being silently re-typed. Parquet readers keep column pruning and
filter pushdown: callers select and filter after the read and Catalyst pushes
both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.spec import SUBSCRIBER_COLUMNS, SUBSCRIBER_SCHEMA

_T = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

SCORING_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("customer_ref", T.StringType(), True),
    ]
    + [
        T.StructField(name, _T[kind], True)
        for name, kind in SUBSCRIBER_COLUMNS
        if name not in ("Customer_ID", "Customer_Status", "Churn_Category", "Churn_Reason")
    ]
)

HOLDOUT_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("Customer_ID", T.StringType(), True),
        T.StructField("split", T.StringType(), True),
        T.StructField("actual_status", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

TRAINING_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("intervention_cost", T.DoubleType(), True),
        T.StructField("missed_churner_cost", T.DoubleType(), True),
        T.StructField("test_size", T.DoubleType(), True),
        T.StructField("split_seed", T.IntegerType(), True),
        T.StructField("cost_ratios", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("note", T.StringType(), True),
    ]
)

SCORER_BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("bundle_id", T.LongType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("intercept", T.DoubleType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("feature_names", T.ArrayType(T.StringType(), True), True),
    ]
)

SCORER_TERM_SCHEMA = T.StructType(
    [
        T.StructField("bundle_id", T.LongType(), True),
        T.StructField("feature", T.StringType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("center", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), True),
        T.StructField("weight", T.DoubleType(), True),
    ]
)

#: What batch and stream scoring store, partitioned by outcome.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_ref", T.StringType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("will_churn", T.BooleanType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("rule_baseline_would_flag", T.BooleanType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("request", SCORING_REQUEST_SCHEMA),
        T.StructField("outcome", T.StringType()),
    ]
)

#: The customer export as dumped at each month's end.
MONTHLY_EXPORT_SCHEMA = T.StructType(
    [T.StructField("exported_on", T.TimestampType(), True), T.StructField("loaded_at", T.TimestampType(), True)]
    + SUBSCRIBER_SCHEMA.fields
)

SCHEMAS = {
    "monthly_exports": MONTHLY_EXPORT_SCHEMA,
    "subscribers": SUBSCRIBER_SCHEMA,
    "scoring_requests": SCORING_REQUEST_SCHEMA,
    "holdout_scores": HOLDOUT_SCORE_SCHEMA,
    "training_runs": TRAINING_RUN_SCHEMA,
    "scorer_bundles": SCORER_BUNDLE_SCHEMA,
    "scorer_terms": SCORER_TERM_SCHEMA,
}


class SchemaMismatch(ValueError):
    """The stored file does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one retention table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when the stored file's columns or types differ from the declared ones.

    Only the file footer is read; nullability is not compared.
    """
    stored = spark.read.parquet(path).schema
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(
            f"{path} does not match the declared schema; missing {missing}, unexpected {extra}"
        )


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def monthly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_exports")


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def scorer_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorer_bundles")


def scorer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorer_terms")
