"""Profiles of the raw export: shares, rates, null counts and pick lists.

Several profiles look at many columns at once. They are computed in a single
scan: each row is unpivoted into (column, value) pairs and grouped, so the
map-side partial aggregate reduces the data to one row per distinct value
before anything is shuffled. Grand totals come from an uncorrelated scalar
subquery, which Spark runs as its own small job and inlines as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import binary_label, filled, is_labelled
from churnkit.spec import TELECOM, ChurnSpec

SHARE_COLUMNS = ("Gender", "Contract", "State", "Internet_Type")
NONNULL_SHARE_COLUMNS = ("Gender", "Contract", "State", "Internet_Type", "Payment_Method", "Value_Deal")
DOMAIN_COLUMNS = ("Internet_Type", "Payment_Method", "State")
SEGMENT_DIMENSIONS = (
    "Gender",
    "Married",
    "State",
    "Contract",
    "Payment_Method",
    "Internet_Type",
    "Value_Deal",
    "Phone_Service",
    "Internet_Service",
)


def unpivot_values(df: DataFrame, columns, name: str = "column_name", value: str = "value") -> DataFrame:
    """One (column name, value as string) row per input row and column."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def category_share(df: DataFrame, columns=SHARE_COLUMNS) -> DataFrame:
    """Rows and percentage of all rows per stored value; NULL is its own group."""
    total = df.agg(F.count("*")).scalar()
    grouped = unpivot_values(df, columns).groupBy("column_name", "value").agg(
        F.count("*").alias("total_count")
    )
    return grouped.select(
        "column_name",
        "value",
        "total_count",
        (F.lit(100.0) * F.col("total_count") / total).alias("percentage"),
    )


def category_share_nonnull(df: DataFrame, columns=NONNULL_SHARE_COLUMNS) -> DataFrame:
    """As ``category_share`` but counting non-NULL values: the NULL group shows 0."""
    total = df.agg(F.count("*")).scalar()
    grouped = unpivot_values(df, columns).groupBy("column_name", "value").agg(
        F.count("value").alias("total_count")
    )
    return grouped.select(
        "column_name",
        "value",
        "total_count",
        (F.lit(100.0) * F.col("total_count") / total).alias("percentage"),
    )


def revenue_share(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Rows, exact revenue and revenue share per stored status value."""
    cents = F.col(spec.revenue_col).cast("decimal(18,2)")
    grand = df.agg(F.sum(cents)).scalar()
    grouped = df.groupBy(spec.target).agg(
        F.count("*").alias("total_count"),
        F.sum(cents).cast("decimal(20,2)").alias("total_revenue"),
    )
    return grouped.select(
        spec.target,
        "total_count",
        "total_revenue",
        (F.lit(100.0) * F.col("total_revenue").cast("double") / grand.cast("double")).alias("percentage_revenue"),
    )


def churn_rate_by_segment(df: DataFrame, spec: ChurnSpec = TELECOM, segment: str | None = None) -> DataFrame:
    """Customers, churners and churn rate (percent) per segment value of labelled rows."""
    segment = segment or spec.contract_col
    grouped = (
        df.where(is_labelled(spec))
        .groupBy(F.col(segment).cast("string").alias("segment"))
        .agg(F.count("*").alias("customers"), F.sum(binary_label(spec)).cast("long").alias("churned"))
    )
    return grouped.withColumn("churn_rate_pct", F.lit(100.0) * F.col("churned") / F.col("customers"))


def top_segments(df: DataFrame, spec: ChurnSpec = TELECOM, segment: str = "State", k: int = 5) -> DataFrame:
    """The ``k`` segments with the highest churn rate among labelled rows.

    Ties go to more customers, then the smaller value, NULL last. The ranking
    runs over the grouped rows (one per segment value), never over customers.
    """
    rates = churn_rate_by_segment(df, spec, segment)
    order = [F.col("churn_rate_pct").desc(), F.col("customers").desc(), F.col("segment").asc_nulls_last()]
    top = rates.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", F.col("segment").alias(segment), "customers", "churned", "churn_rate_pct"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, zeros included, in source order."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns
    ]
    return counts.select(F.inline(F.array(*pairs)))


def null_counts_wide(df: DataFrame) -> DataFrame:
    """The same NULL counts as one row of ``<column>_Null_Count``."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_Null_Count") for c in df.columns])


def churn_reasons(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Churners per (category, reason), NULLs filled 'Others', with share of all churners."""
    cat, reason = spec.leaking
    churned = df.where(F.coalesce(F.col(spec.target) == F.lit(spec.positive), F.lit(False)))
    rows = churned.select(
        F.coalesce(F.col(cat), F.lit(spec.fills.get(cat, "Others"))).alias(cat),
        F.coalesce(F.col(reason), F.lit(spec.fills.get(reason, "Others"))).alias(reason),
    )
    total = churned.agg(F.count("*")).scalar()
    grouped = rows.groupBy(cat, reason).agg(F.count("*").alias("customers"))
    return grouped.withColumn("pct_of_churners", F.lit(100.0) * F.col("customers") / total)


def category_domains(df: DataFrame, columns=DOMAIN_COLUMNS) -> DataFrame:
    """Sorted distinct non-NULL values per column with their 1-based position.

    Strings compare by code point (Spark orders UTF-8 bytes). The window runs
    over distinct values of one column, bounded by that column's cardinality.
    """
    distinct = unpivot_values(df, columns).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def typical_profile(df: DataFrame, spec: ChurnSpec = TELECOM, features=None) -> DataFrame:
    """Most frequent non-NULL value of every feature over labelled raw rows.

    Ties go to the smallest value (numeric order for numbers, code-point order
    for strings); an all-NULL column gives NULL. Counting is a distributed
    group-by on (column, value), so no single task holds a column's values.
    """
    feats = list(spec.features if features is None else features)
    types = dict(df.dtypes)
    order = [c for c in df.columns if c in feats]
    rows = df.where(is_labelled(spec))
    numeric = {c for c in order if types[c] in ("int", "bigint", "double", "float", "smallint")}
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if c in numeric else F.col(c).cast("string")).alias("txt"),
        )
        for c in order
    ]
    values = rows.select(F.inline(F.array(*pairs))).where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    counts = values.groupBy("column_name", "num", "txt").agg(F.count("*").alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("num"), F.col("txt"))).alias("best")
    )
    picked = best.select("column_name", F.col("best.num").alias("num"), F.col("best.txt").alias("txt"))
    wide = picked.groupBy().pivot("column_name", order).agg(F.first(F.struct("num", "txt")))
    out = []
    for c in order:
        field = "num" if c in numeric else "txt"
        out.append(F.col(f"`{c}`.{field}").cast(types[c]).alias(c))
    return wide.select(*out)


def segment_breakdown(df: DataFrame, spec: ChurnSpec = TELECOM, dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Customers, churners and exact churned revenue per value of each dimension.

    Runs over production rows; one scan, unpivoted per dimension and grouped
    with a map-side partial aggregate.
    """
    prod = df.select(*filled(df, spec.feature_fills))
    churner = F.coalesce(F.col(spec.target) == F.lit(spec.positive), F.lit(False))
    base = prod.select(
        *[F.col(d) for d in dimensions],
        churner.alias("__churner"),
        F.when(churner, F.col(spec.revenue_col).cast("decimal(18,2)")).alias("__rev"),
    )
    pairs = [
        F.struct(
            F.lit(d).alias("dimension"),
            F.col(d).cast("string").alias("value"),
            F.col("__churner").alias("churner"),
            F.col("__rev").alias("rev"),
        )
        for d in dimensions
    ]
    long = base.select(F.inline(F.array(*pairs)))
    return long.groupBy("dimension", "value").agg(
        F.count("*").alias("customers"),
        F.count_if("churner").alias("churners"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(20,2)").alias("churned_revenue"),
    )


def leakage_profile(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Non-NULL rate of every column per outcome class over raw labelled rows.

    A column whose rate is 1.0 in one class and 0.0 in the other encodes the
    label. Must run before any filling. One aggregate with conditional means.
    """
    rows = df.where(is_labelled(spec))
    cols = [c for c in df.columns if c not in (spec.key, spec.target)]
    status = F.col(spec.target)
    aggs = []
    for c in cols:
        present = F.col(c).isNotNull().cast("double")
        aggs.append(F.avg(F.when(status == F.lit(spec.positive), present)).alias(f"{c}__p"))
        aggs.append(F.avg(F.when(status == F.lit(spec.negative), present)).alias(f"{c}__n"))
    rates = rows.agg(*aggs)
    entries = []
    for c in cols:
        p, n = F.col(f"{c}__p"), F.col(f"{c}__n")
        leaks = ((p == 1.0) & (n == 0.0)) | ((p == 0.0) & (n == 1.0))
        for st, rate in ((spec.positive, p), (spec.negative, n)):
            entries.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(st).alias("status"),
                    rate.alias("nonnull_rate"),
                    F.coalesce(leaks, F.lit(False)).alias("leaks"),
                )
            )
    return rates.select(F.inline(F.array(*entries)))
