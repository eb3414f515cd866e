"""Cleaning: production fills, modelling and scoring views, coercion checks.

Every operator is a projection or filter over the raw table (one narrow
stage), except the checks, which are one aggregate each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.columns import binary_label as label_expr
from churnkit.functions.columns import all_present, filled, is_labelled, is_unlabelled
from churnkit.spec import TELECOM, ChurnSpec, SpecError, assert_no_banned_features


class CoercionError(ValueError):
    """The frame still holds values that block modelling."""


def production_rows(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """All rows, same columns and order, structural NULLs filled."""
    return df.select(*filled(df, spec.fills))


def labelled_rows(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Rows with a known outcome, filled, without the label-leaking columns."""
    return (
        df.where(is_labelled(spec))
        .select(*filled(df, spec.fills))
        .drop(*spec.leaking)
    )


def unlabelled_rows(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Newly joined rows, filled, without the label-leaking columns."""
    return (
        df.where(is_unlabelled(spec))
        .select(*filled(df, spec.fills))
        .drop(*spec.leaking)
    )


def with_label(df: DataFrame, spec: ChurnSpec = TELECOM, name: str = "label") -> DataFrame:
    """Attach the 0/1 label: 1 only for the exact positive status."""
    return df.withColumn(name, label_expr(spec))


def categorical_null_report(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Categorical features that still hold NULLs after filling labelled rows.

    One aggregate over the filled labelled rows; an empty result means the
    coerced frame is usable.
    """
    rows = df.where(is_labelled(spec)).select(*filled(df, spec.feature_fills))
    cats = [c for c in spec.categorical if c in rows.columns]
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cats])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cats]))
    )
    return stacked.where(F.col("null_rows") > 0)


def missing_columns(df: DataFrame, columns) -> list[str]:
    return [c for c in columns if c not in df.columns]


def coerce_categoricals(df: DataFrame, spec: ChurnSpec = TELECOM, strict: bool = True) -> DataFrame:
    """Filled labelled rows with categoricals as strings; refused if NULLs remain.

    Applying it twice gives the same frame: fills only touch NULLs and the
    Yes/No rendering only touches booleans.
    """
    absent = missing_columns(df, spec.categorical)
    if absent and strict:
        raise SpecError(f"missing categorical columns: {absent}")
    report = categorical_null_report(df, spec).collect()
    if report:
        detail = ", ".join(f"{r['column_name']} ({r['null_rows']})" for r in report)
        raise CoercionError(f"categorical columns with NULLs after filling: {detail}")
    out = df.where(is_labelled(spec)).select(*filled(df, spec.feature_fills))
    return out.withColumns({c: F.col(c).cast("string") for c in spec.categorical if c in out.columns})


def numeric_value_report(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Numeric features of labelled rows with NULL, non-finite or unparseable values.

    Values are taken as doubles. A value that is present but does not parse
    (the string ``"seventy"``) counts in ``unparseable_rows``; NULLs are never
    imputed.
    """
    rows = df.where(is_labelled(spec))
    nums = [c for c in spec.numeric if c in rows.columns]
    aggs = []
    for c in nums:
        x = F.col(c).try_cast("double")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.isnan(x) | (F.abs(x) == F.lit(float("inf")))).alias(f"{c}__nonfinite"),
            F.count_if(F.col(c).isNotNull() & x.isNull()).alias(f"{c}__bad"),
        ]
    counts = rows.agg(*aggs)
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__null").alias("null_rows"),
                        F.col(f"{c}__nonfinite").alias("nonfinite_rows"),
                        F.col(f"{c}__bad").alias("unparseable_rows"),
                    )
                    for c in nums
                ]
            )
        )
    )
    return stacked.where(
        (F.col("null_rows") > 0) | (F.col("nonfinite_rows") > 0) | (F.col("unparseable_rows") > 0)
    )


def coerce_numerics(df: DataFrame, spec: ChurnSpec = TELECOM, strict: bool = True) -> DataFrame:
    """Labelled rows with numeric features as doubles; refused when any value blocks modelling.

    The error names up to five offending values per column.
    """
    absent = missing_columns(df, spec.numeric)
    if absent and strict:
        raise SpecError(f"missing numeric columns: {absent}")
    report = numeric_value_report(df, spec).collect()
    if report:
        parts = []
        for r in report:
            c = r["column_name"]
            sample = (
                df.where(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull())
                .select(F.col(c).cast("string"))
                .limit(5)
                .collect()
            )
            shown = [s[0] for s in sample]
            parts.append(
                f"{c} (null {r['null_rows']}, non-finite {r['nonfinite_rows']}, "
                f"unparseable {r['unparseable_rows']}{', e.g. ' + repr(shown) if shown else ''})"
            )
        raise CoercionError("numeric columns that block modelling: " + "; ".join(parts))
    rows = df.where(is_labelled(spec))
    return rows.withColumns({c: F.col(c).cast("double") for c in spec.numeric if c in df.columns})


def _feature_projection(df: DataFrame, spec: ChurnSpec, features) -> list:
    cols = []
    for c in features:
        if c in spec.numeric:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return cols


def feature_columns(df: DataFrame, spec: ChurnSpec = TELECOM) -> list:
    """The declared features of ``df`` in the types that models take."""
    return _feature_projection(df, spec, spec.features)


def _declared(spec: ChurnSpec, features) -> tuple[str, ...]:
    features = tuple(spec.features if features is None else features)
    assert_no_banned_features(features, spec)
    nums = [c for c in spec.numeric if c in features]
    cats = [c for c in features if c not in spec.numeric]
    return tuple(nums + cats)


def feature_frame(df: DataFrame, spec: ChurnSpec = TELECOM, features=None) -> DataFrame:
    """Key, the declared features (numerics first, as doubles) and the label.

    Labelled rows only, after the production fills; a row that still holds a
    NULL in any feature is left out (see ``feature_rows_left_out``). The key
    and the label-leaking columns are refused as features.
    """
    feats = _declared(spec, features)
    rows = df.where(is_labelled(spec)).select(*filled(df, spec.feature_fills))
    complete = rows.where(all_present(feats))
    return complete.select(
        F.col(spec.key), *_feature_projection(complete, spec, feats), label_expr(spec).alias("label")
    )


def feature_rows_left_out(df: DataFrame, spec: ChurnSpec = TELECOM, features=None,
                          population: str = "labelled") -> DataFrame:
    """One row: how many rows of the population a feature frame leaves out for NULLs."""
    feats = _declared(spec, features)
    cond = is_labelled(spec) if population == "labelled" else is_unlabelled(spec)
    rows = df.where(cond).select(*filled(df, spec.feature_fills))
    any_null = F.lit(False)
    for c in feats:
        any_null = any_null | F.col(c).isNull()
    return rows.agg(F.count("*").alias("rows"), F.count_if(any_null).alias("rows_left_out"))


def inference_frame(df: DataFrame, spec: ChurnSpec = TELECOM, features=None,
                    population: str = "unlabelled") -> DataFrame:
    """Key and the declared features of rows to score; no label, status or extras.

    ``population`` is ``"unlabelled"`` (newly joined rows) or ``"all"``.
    """
    feats = _declared(spec, features)
    rows = df.where(is_unlabelled(spec)) if population == "unlabelled" else df
    rows = rows.select(*filled(rows, spec.feature_fills))
    complete = rows.where(all_present(feats))
    return complete.select(F.col(spec.key), *_feature_projection(complete, spec, feats))


def with_key_problem(rows: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Distinct rows with ``reason``: 'blank_key', 'conflicting_key' or NULL.

    A key conflicts when several, differing rows hold it: nothing in an export
    says which one is current. Only the repeated keys are joined back, so the
    rows of a key need not fit into one task.
    """
    key = F.col(spec.key)
    blank = F.coalesce(key.rlike(r"(?U)^\s*$"), F.lit(True))
    repeated = rows.where(~blank).groupBy(spec.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select(spec.key, F.lit("conflicting_key").alias("conflict"))
    return rows.join(repeated, spec.key, "left") \
        .select(*rows.columns, F.when(blank, F.lit("blank_key")).otherwise(F.col("conflict")).alias("reason"))
