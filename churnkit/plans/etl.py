"""Load, publish and export jobs.

``etl_load`` reads the raw export with its declared schema, gates it before
anything is written, stores staging and production tables and publishes the
modelling, scoring and reporting views. The export jobs write tables and
reports as CSV or JSON and read them back with declared schemas, so a
round-trip mismatch is visible in the returned rows.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.operators import audit, clean, metrics, profile, reports
from churnkit.operators.spellings import replace_spellings, spelling_changes
from churnkit.sources.files import materialize_table, read_csv, read_json, write_csv, write_json
from churnkit.sources.tables import check_schema, holdout_scores, subscribers, table_path, training_runs
from churnkit.session import new_run_dir
from churnkit.spec import TELECOM, ChurnSpec

log = logging.getLogger(__name__)

#: Columns of free text, whose spellings are left as they are.
FREE_TEXT = ("Churn_Reason",)


class LoadGateError(RuntimeError):
    """The raw export failed the load gate; nothing was written."""


def staging_check_of(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """One row: rows, distinct keys, NULL keys and whether the key is unique."""
    per_key = df.groupBy(spec.key).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(spec.key).alias("n_customers"),
        F.coalesce(F.sum(F.when(F.col(spec.key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    ).withColumn(
        "customer_id_is_unique", (F.col("n_rows") == F.col("n_customers")) & (F.col("null_keys") == 0)
    )


def gate(df: DataFrame, min_rows: int = 0, spec: ChurnSpec = TELECOM, stop: bool = True) -> dict:
    """The load check with its problems: a NULL or repeated key, or fewer rows than
    ``min_rows``. With ``stop`` a problem fails the load."""
    row = staging_check_of(df, spec).collect()[0].asDict()
    problems = []
    if not row["customer_id_is_unique"]:
        problems.append(
            f"{spec.key} is not unique: {row['n_rows']} rows, {row['n_customers']} keys, {row['null_keys']} NULL"
        )
    if min_rows and row["n_rows"] < min_rows:
        problems.append(f"only {row['n_rows']} rows, fewer than {min_rows}")
    if problems and stop:
        raise LoadGateError("; ".join(problems))
    return row | {"problems": problems}


def publish_views(spark: SparkSession, staging: DataFrame, production: DataFrame,
                  spec: ChurnSpec = TELECOM, prefix: str = "") -> list[str]:
    """Register the modelling, scoring, reasons, profile and null-count views."""
    views = {
        "stg_churn": staging,
        "prod_churn": production,
        "vw_churn_data": clean.labelled_rows(production, spec),
        "vw_join_data": clean.unlabelled_rows(production, spec),
        "vw_churn_reasons": profile.churn_reasons(production, spec),
        "profile_category_share": profile.category_share(staging),
        "profile_status_revenue": profile.revenue_share(staging, spec),
        "churn_rate_by_contract": profile.churn_rate_by_segment(staging, spec),
        "null_counts": profile.null_counts(staging),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def raw_export(spark: SparkSession, data_dir: str, csv_path: str | None = None, spec: ChurnSpec = TELECOM) -> DataFrame:
    """The raw export with its declared columns and types, from the stored table or a headed CSV file."""
    if csv_path:
        return read_csv(spark, csv_path, spec.schema)
    check_schema(spark, table_path(data_dir, "subscribers"), spec.schema)
    return subscribers(spark, data_dir)


def etl_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_rows: int = 0,
             gate_load: bool = False, spec: ChurnSpec = TELECOM, csv_path: str | None = None) -> DataFrame:
    """Load the raw export, gate it, store staging and production, publish views.

    With ``gate_load`` the key must be non-NULL and unique and there must be
    at least ``min_rows`` rows (0 disables the size check). The gate runs
    before anything is written, so a failing load leaves earlier outputs
    untouched. With ``gate_load=False`` the run proceeds on a dirty export. The
    check is always made and stored as JSON under ``load_check``. ``csv_path``
    names an existing headed CSV export to load in place of the stored table.
    Returns the stored production table.
    """
    raw = raw_export(spark, data_dir, csv_path, spec)
    check = gate(raw, min_rows, spec, stop=gate_load)
    log.info("load check: %s", check)
    out_dir = out_dir or new_run_dir(spark, "etl_load")
    checked = spark.createDataFrame([check], "n_rows bigint, n_customers bigint, null_keys bigint, "
                                             "customer_id_is_unique boolean, problems array<string>")
    write_json(checked, os.path.join(out_dir, "load_check"), mode="overwrite")
    staging = materialize_table(raw, os.path.join(out_dir, "staging"))
    production = materialize_table(clean.production_rows(staging, spec), os.path.join(out_dir, "production"))
    publish_views(spark, staging, production, spec)
    return production


def clean_export_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_rows: int = 0,
                      spec: ChurnSpec = TELECOM, csv_path: str | None = None) -> DataFrame:
    """Load an export whose keys are not unique: one undisputed row per customer.

    Rows that repeat exactly count once. Rows with a blank key, and all rows of a
    key that still has several, go to ``quarantine`` as they came, with their
    reason; the others are filled and published as ``production``. Both are new
    table versions, written only after the load check has passed, so a failing
    load leaves earlier outputs untouched. ``csv_path`` names a headed CSV
    export to load in place of the stored table.
    """
    raw = raw_export(spark, data_dir, csv_path, spec)
    out_dir = out_dir or new_run_dir(spark, "clean_export_load")
    marked = clean.with_key_problem(materialize_table(raw.distinct(), os.path.join(out_dir, "staging")), spec)
    accepted = marked.where("reason IS NULL").drop("reason")
    log.info("load check: %s", gate(accepted, min_rows, spec))
    materialize_table(marked.where("reason IS NOT NULL"), os.path.join(out_dir, "quarantine"))
    return materialize_table(clean.production_rows(accepted, spec), os.path.join(out_dir, "production"))


def fill_defaults(spark: SparkSession, data_dir: str, spec: ChurnSpec = TELECOM) -> DataFrame:
    """The production rows: every raw row with its structural NULLs filled."""
    return clean.production_rows(subscribers(spark, data_dir), spec)


def materialize_production(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           spec: ChurnSpec = TELECOM) -> DataFrame:
    """Store the production rows as a new table version and return the stored copy."""
    out_dir = out_dir or new_run_dir(spark, "materialize_table")
    return materialize_table(clean.production_rows(subscribers(spark, data_dir), spec),
                             os.path.join(out_dir, "production"))


def named_views(spark: SparkSession, data_dir: str, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Publish the reporting views over the raw export and read the modelling view back by name."""
    raw = subscribers(spark, data_dir)
    publish_views(spark, raw, clean.production_rows(raw, spec), spec)
    return spark.table("vw_churn_data")


def staging_check(spark: SparkSession, data_dir: str, spec: ChurnSpec = TELECOM) -> DataFrame:
    """The load check of the raw export: rows, distinct keys, NULL keys, key uniqueness."""
    return staging_check_of(subscribers(spark, data_dir), spec)


def scan_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
             spec: ChurnSpec = TELECOM) -> DataFrame:
    """Read a headed CSV export with the declared schema.

    The raw export is first written as headed CSV (the form it arrives in
    from the source system), then scanned back with the declared schema in
    fail-fast mode: a file whose header or values do not fit fails the read.
    """
    out_dir = out_dir or new_run_dir(spark, "scan_csv")
    write_csv(subscribers(spark, data_dir), os.path.join(out_dir, "raw"))
    return read_csv(spark, os.path.join(out_dir, "raw"), spec.schema)


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               spec: ChurnSpec = TELECOM) -> DataFrame:
    """Write production and its views as headed CSV; return production read back."""
    out_dir = out_dir or new_run_dir(spark, "export_csv")
    production = clean.production_rows(subscribers(spark, data_dir), spec)
    write_csv(production, os.path.join(out_dir, "production"))
    write_csv(clean.labelled_rows(production, spec), os.path.join(out_dir, "vw_churn_data"))
    write_csv(clean.unlabelled_rows(production, spec), os.path.join(out_dir, "vw_join_data"))
    write_csv(profile.churn_reasons(production, spec), os.path.join(out_dir, "vw_churn_reasons"))
    return read_csv(spark, os.path.join(out_dir, "production"), spec.schema)


_AUDIT_COUNTS = {
    "n_rows_raw", "n_rows_modelling", "n_rows_scoring", "duplicate_customer_ids",
    "exact_duplicate_rows", "internet_block_null_rows", "value_deal_null_rows",
}


def _audit_type(name: str) -> T.DataType:
    if name in _AUDIT_COUNTS:
        return T.LongType()
    if name == "revenue_gap_explained_by_tenure":
        return T.BooleanType()
    return T.DoubleType()


AUDIT_SCHEMA = T.StructType([T.StructField(n, _audit_type(n), True) for n in audit.AUDIT_FIELDS])


def export_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit record as JSON and return it read back with its schema."""
    out_dir = out_dir or new_run_dir(spark, "export_json")
    record = audit.audit_record(subscribers(spark, data_dir))
    write_json(record, os.path.join(out_dir, "data_audit"))
    return read_json(spark, os.path.join(out_dir, "data_audit"), AUDIT_SCHEMA)


def unify_spellings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    spec: ChurnSpec = TELECOM) -> DataFrame:
    """The raw export with the spellings of each value brought together, so that customers
    marked 'churned' or 'Stayed ' are not lost to reports and training.

    Keys and free-text reasons stay as they are. The list of changes (column, old and
    new spelling, rows) is written to ``spelling_changes`` in ``out_dir``.
    """
    rows = subscribers(spark, data_dir)
    columns = [c for c, kind in rows.dtypes if kind == "string" and c not in (spec.key, *FREE_TEXT)]
    path = os.path.join(out_dir or new_run_dir(spark, "unify_spellings"), "spelling_changes")
    spelling_changes(rows, columns).write.mode("errorifexists").parquet(path)
    return replace_spellings(rows, spark.read.parquet(path))


def data_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audit record, written as JSON, with the four baselines written as CSV."""
    out_dir = out_dir or new_run_dir(spark, "data_audit")
    raw = subscribers(spark, data_dir)
    record = audit.audit_record(raw)
    write_json(record, os.path.join(out_dir, "data_audit"))
    write_csv(metrics.all_baselines(raw), os.path.join(out_dir, "baselines"), single_file=True)
    return read_json(spark, os.path.join(out_dir, "data_audit"), AUDIT_SCHEMA)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("base_rate", T.DoubleType()),
        T.StructField("winner", T.StringType()),
        T.StructField("winner_threshold", T.DoubleType()),
        T.StructField("calibrated_expected_cost", T.DoubleType()),
        T.StructField("calibrated_roc_auc", T.DoubleType()),
        T.StructField("calibrated_brier", T.DoubleType()),
        T.StructField("threshold_stable", T.BooleanType()),
    ]
)


def training_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One summary row per training run, written as JSON and read back."""
    out_dir = out_dir or new_run_dir(spark, "training_summary")
    rows = metrics.holdout_rows(holdout_scores(spark, data_dir))
    summary = reports.training_summary(rows, training_runs(spark, data_dir))
    write_json(summary, os.path.join(out_dir, "summary"))
    return read_json(spark, os.path.join(out_dir, "summary"), SUMMARY_SCHEMA)
