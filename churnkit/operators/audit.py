"""Audit of the raw export: sizes, duplicates, base rate, leakage, class means.

The whole audit is three aggregates over one table: a wide one-row aggregate,
a group-by on the key and a group-by on the whole row. The group-bys combine
partially on the map side, so a key or row repeated on a third of all rows
still reaches the shuffle as one row per task. The three one-row results are
combined with scalar subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import binary_label, is_labelled, ratio_or_null
from churnkit.spec import TELECOM, ChurnSpec

AUDIT_FIELDS = (
    "n_rows_raw",
    "n_rows_modelling",
    "n_rows_scoring",
    "duplicate_customer_ids",
    "exact_duplicate_rows",
    "churn_rate",
    "majority_class_accuracy",
    "churn_category_nonnull_when_churned",
    "churn_category_nonnull_when_stayed",
    "churn_reason_nonnull_when_churned",
    "churn_reason_nonnull_when_stayed",
    "internet_block_null_rows",
    "value_deal_null_rows",
    "mean_tenure_churned",
    "mean_tenure_stayed",
    "mean_revenue_churned",
    "mean_revenue_stayed",
    "revenue_gap_explained_by_tenure",
)


def _status_is(spec: ChurnSpec, value: str) -> Column:
    return F.coalesce(F.col(spec.target) == F.lit(value), F.lit(False))


def duplicate_keys(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Rows beyond the first per key (all NULL keys are one value), and keys repeated."""
    per_key = df.groupBy(spec.key).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.sum("n").cast("long").alias("n_rows"),
        (F.sum("n") - F.count("*")).cast("long").alias("duplicate_customer_ids"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("duplicate_customer_ids", F.lit(0)).alias("duplicate_customer_ids"),
        "repeated_keys",
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first per whole-row value; NULLs equal each other."""
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    return per_row.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("exact_duplicate_rows")
    )


def base_rate(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Row counts per population and the churn base rate the models must beat."""
    labelled = is_labelled(spec)
    return df.agg(
        F.count("*").alias("n_rows_raw"),
        F.count_if(labelled).alias("n_rows_modelling"),
        F.count_if(_status_is(spec, spec.unlabelled)).alias("n_rows_scoring"),
        F.avg(F.when(labelled, binary_label(spec))).alias("churn_rate"),
    ).withColumn("majority_class_accuracy", F.lit(1.0) - F.col("churn_rate"))


def structural_nulls(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Labelled rows with the whole internet block NULL, and with no deal."""
    block_null = F.lit(True)
    for c in spec.internet_block:
        block_null = block_null & F.col(c).isNull()
    rows = df.where(is_labelled(spec))
    return rows.agg(
        F.count_if(block_null).alias("internet_block_null_rows"),
        F.count_if(F.col(spec.deal_col).isNull()).alias("value_deal_null_rows"),
    )


def _class_means(spec: ChurnSpec) -> list[Column]:
    churned = _status_is(spec, spec.positive)
    stayed = _status_is(spec, spec.negative)
    return [
        F.avg(F.when(churned, F.col(spec.tenure_col))).alias("mean_tenure_churned"),
        F.avg(F.when(stayed, F.col(spec.tenure_col))).alias("mean_tenure_stayed"),
        F.avg(F.when(churned, F.col(spec.revenue_col))).alias("mean_revenue_churned"),
        F.avg(F.when(stayed, F.col(spec.revenue_col))).alias("mean_revenue_stayed"),
    ]


def _gap_explained() -> Column:
    tenure_ratio = ratio_or_null(F.col("mean_tenure_churned"), F.col("mean_tenure_stayed"))
    revenue_ratio = ratio_or_null(F.col("mean_revenue_churned"), F.col("mean_revenue_stayed"))
    return (F.abs(tenure_ratio - revenue_ratio) < F.lit(0.10)).alias("revenue_gap_explained_by_tenure")


def class_mean_gap(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Mean tenure and revenue per class, and whether tenure explains the revenue gap.

    The gap counts as explained when the churned/stayed ratios of the two
    means differ by less than 0.10; NULL when a ratio is undefined.
    """
    means = df.where(is_labelled(spec)).agg(*_class_means(spec))
    return means.select("*", _gap_explained())


def audit_record(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """The one-row, 18-field audit of the raw (unfilled) export."""
    labelled = is_labelled(spec)
    churned = _status_is(spec, spec.positive)
    stayed = _status_is(spec, spec.negative)
    cat, reason = spec.leaking
    block_null = F.lit(True)
    for c in spec.internet_block:
        block_null = block_null & F.col(c).isNull()

    def nonnull_rate(col: str, cls: Column) -> Column:
        return F.avg(F.when(cls, F.col(col).isNotNull().cast("double")))

    wide = df.agg(
        F.count("*").alias("n_rows_raw"),
        F.count_if(labelled).alias("n_rows_modelling"),
        F.count_if(_status_is(spec, spec.unlabelled)).alias("n_rows_scoring"),
        F.avg(F.when(labelled, binary_label(spec))).alias("churn_rate"),
        nonnull_rate(cat, churned).alias("churn_category_nonnull_when_churned"),
        nonnull_rate(cat, stayed).alias("churn_category_nonnull_when_stayed"),
        nonnull_rate(reason, churned).alias("churn_reason_nonnull_when_churned"),
        nonnull_rate(reason, stayed).alias("churn_reason_nonnull_when_stayed"),
        F.count_if(labelled & block_null).alias("internet_block_null_rows"),
        F.count_if(labelled & F.col(spec.deal_col).isNull()).alias("value_deal_null_rows"),
        *_class_means(spec),
    )
    dup_keys = duplicate_keys(df, spec).select("duplicate_customer_ids").scalar()
    dup_rows = duplicate_rows(df).scalar()
    out = wide.select(
        "*",
        dup_keys.alias("duplicate_customer_ids"),
        dup_rows.alias("exact_duplicate_rows"),
        (F.lit(1.0) - F.col("churn_rate")).alias("majority_class_accuracy"),
        _gap_explained(),
    )
    return out.select(*AUDIT_FIELDS)
