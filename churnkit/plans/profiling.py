"""Jobs over the raw subscriber export: views, profiles and the audit.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.columns import binary_label, month_to_month_flag, short_tenure_flag
from churnkit.operators import audit, clean, metrics, profile
from churnkit.sources.tables import subscribers
from churnkit.spec import TELECOM

log = logging.getLogger(__name__)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling view: labelled rows, filled, without churn category and reason."""
    return clean.labelled_rows(subscribers(spark, data_dir))


def unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring view: newly joined rows, filled, without churn category and reason."""
    return clean.unlabelled_rows(subscribers(spark, data_dir))


def binary_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its 0/1 churn label."""
    df = subscribers(spark, data_dir)
    return df.select(TELECOM.key, TELECOM.target, binary_label(TELECOM).alias("label"))


def rule_flags(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Both targeting rules per row: month-to-month contract, short tenure."""
    df = subscribers(spark, data_dir)
    return df.select(
        TELECOM.key,
        month_to_month_flag(TELECOM).alias("month_to_month"),
        short_tenure_flag(TELECOM, months).alias("short_tenure"),
    )


def coerce_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical features of labelled rows still NULL after filling (empty when clean)."""
    return clean.categorical_null_report(subscribers(spark, data_dir))


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features of labelled rows with NULL or non-finite values."""
    report = clean.numeric_value_report(subscribers(spark, data_dir))
    return report.select("column_name", "null_rows", "nonfinite_rows")


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, 28 declared features and label of complete labelled rows.

    Logs how many labelled rows are left out for a NULL feature.
    """
    raw = subscribers(spark, data_dir)
    left = clean.feature_rows_left_out(raw).collect()[0]
    log.info("feature frame leaves out %d of %d labelled rows for NULL features",
             left["rows_left_out"], left["rows"])
    return clean.feature_frame(raw)


def inference_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and 28 declared features of complete newly joined rows."""
    return clean.inference_frame(subscribers(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all rows per value of gender, contract, state and internet type."""
    return profile.category_share(subscribers(spark, data_dir))


def category_share_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows per value counting only non-NULL values."""
    return profile.category_share_nonnull(subscribers(spark, data_dir))


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact revenue and revenue share per customer status."""
    return profile.revenue_share(subscribers(spark, data_dir))


def churn_rate_by_segment(spark: SparkSession, data_dir: str, segment: str = "Contract") -> DataFrame:
    """Churn rate per contract type (or another segment) among labelled rows."""
    return profile.churn_rate_by_segment(subscribers(spark, data_dir), segment=segment)


def top_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The states with the highest churn rate among labelled rows."""
    return profile.top_segments(subscribers(spark, data_dir), k=k)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the raw export, one row per column."""
    return profile.null_counts(subscribers(spark, data_dir))


def null_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the raw export as one wide row."""
    return profile.null_counts_wide(subscribers(spark, data_dir))


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners per category and reason with their share of all churners."""
    return profile.churn_reasons(subscribers(spark, data_dir))


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of internet type, payment method and state."""
    return profile.category_domains(subscribers(spark, data_dir))


def typical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of every feature over labelled rows."""
    return profile.typical_profile(subscribers(spark, data_dir))


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and churned revenue per value of each report dimension."""
    return profile.segment_breakdown(subscribers(spark, data_dir))


def leakage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL rate of every column per outcome class."""
    return profile.leakage_profile(subscribers(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier key, and keys on more than one row."""
    return audit.duplicate_keys(subscribers(spark, data_dir)).select(
        "n_rows", "duplicate_customer_ids", "repeated_keys"
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row exactly."""
    return audit.duplicate_rows(subscribers(spark, data_dir))


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per population and the churn base rate."""
    return audit.base_rate(subscribers(spark, data_dir))


def structural_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows without internet data and without a deal."""
    return audit.structural_nulls(subscribers(spark, data_dir))


def class_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tenure and revenue per class and whether tenure explains the gap."""
    return audit.class_mean_gap(subscribers(spark, data_dir))


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-field audit record of the raw export (no files written)."""
    return audit.audit_record(subscribers(spark, data_dir))


def baseline(spark: SparkSession, data_dir: str, name: str, months: int = 6) -> DataFrame:
    """One named no-model baseline over all labelled rows."""
    rules = metrics.baseline_rules(TELECOM, months)
    return metrics.rule_scores(subscribers(spark, data_dir), {name: rules[name]})


def baseline_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that contacts nobody."""
    return baseline(spark, data_dir, "majority_class")


def baseline_everyone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that contacts everybody."""
    return baseline(spark, data_dir, "flag_everyone")


def baseline_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that contacts every month-to-month subscriber."""
    return baseline(spark, data_dir, "rule_month_to_month")


def baseline_tenure(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """The rule that contacts subscribers in their first ``months`` months."""
    return baseline(spark, data_dir, f"rule_tenure_lt_{months}m", months)


def all_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four no-model baselines side by side."""
    return metrics.all_baselines(subscribers(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of labelled rows."""
    from churnkit.operators.features import class_weights as weights

    df = subscribers(spark, data_dir)
    labelled = df.where(F.col(TELECOM.target).isin(TELECOM.positive, TELECOM.negative))
    return weights(labelled.withColumn("label", binary_label(TELECOM)))
