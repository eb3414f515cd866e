"""Decision metrics, no-model baselines and exact rank metrics.

Every operator takes group columns, so one job evaluates every model of every
training run. Decision metrics are conditional counts in one aggregate.

Rank metrics (ROC-AUC, average precision) need, for each distinct score, the
number of rows scoring at least as high. A window over all of a model's scores
would put the whole model in one task. Instead scores are cut into value
buckets: a small per-bucket table gives each bucket's offset, and the window
only runs inside (group, bucket). Rows are first collapsed to one row per
distinct score, so repeated scores never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import (
    binary_label,
    is_labelled,
    month_to_month_flag,
    safe_ratio,
    short_tenure_flag,
)
from churnkit.spec import TELECOM, ChurnSpec

GROUP = ("run_id", "model_name")
DEFAULT_SCORE_BUCKETS = 4096


def holdout_rows(scores: DataFrame, positive: str = "Churned", split: str = "test") -> DataFrame:
    """Held-out rows with a score, exact repeats counted once, with the 0/1 label."""
    rows = scores.where((F.col("split") == F.lit(split)) & F.col("score").isNotNull()).dropDuplicates()
    return rows.withColumn("label", F.col("actual_status").eqNullSafe(F.lit(positive)).cast("int"))


def confusion_counts(df: DataFrame, flag: Column, group_cols=GROUP, label: str = "label") -> DataFrame:
    """tp, fp, fn, tn per group for a boolean decision column."""
    y = F.col(label) == F.lit(1)
    f = F.coalesce(flag, F.lit(False))
    return df.groupBy(*group_cols).agg(
        F.count_if(f & y).alias("tp"),
        F.count_if(f & ~y).alias("fp"),
        F.count_if(~f & y).alias("fn"),
        F.count_if(~f & ~y).alias("tn"),
    )


def metric_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> list[Column]:
    """accuracy, precision, recall, f1 and flagged share from counts; 0.0 on zero denominators."""
    tp, fp, fn, tn = F.col(tp), F.col(fp), F.col(fn), F.col(tn)
    n = tp + fp + fn + tn
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return [
        safe_ratio(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        safe_ratio(tp + fp, n).alias("flagged_share"),
    ]


def decision_metrics(df: DataFrame, threshold: float = 0.5, group_cols=GROUP,
                     score: str = "score") -> DataFrame:
    """Counts and metrics per group of the decision ``score >= threshold``.

    A single threshold needs only conditional counts per group, which combine
    map-side into one row per group and task.
    """
    counts = confusion_counts(df, F.col(score) >= F.lit(threshold), group_cols)
    return counts.select(*group_cols, "tp", "fp", "fn", "tn", *metric_columns())


def rule_scores(df: DataFrame, rules: dict, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Metrics of named 0/1 rules over labelled rows; one aggregate for all rules."""
    rows = df.where(is_labelled(spec)).withColumn("__y", binary_label(spec) == F.lit(1))
    y = F.col("__y")
    aggs = []
    for i, (_, flag) in enumerate(rules.items()):
        f = F.coalesce(flag, F.lit(False))
        aggs += [
            F.count_if(f & y).alias(f"tp{i}"),
            F.count_if(f & ~y).alias(f"fp{i}"),
            F.count_if(~f & y).alias(f"fn{i}"),
            F.count_if(~f & ~y).alias(f"tn{i}"),
        ]
    counts = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(f"tp{i}").alias("tp"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"),
            F.col(f"tn{i}").alias("tn"),
        )
        for i, name in enumerate(rules)
    ]
    long = counts.select(F.inline(F.array(*entries)))
    return long.select("name", *metric_columns())


def baseline_rules(spec: ChurnSpec = TELECOM, months: int = 6) -> dict:
    """The four no-model rules: nobody, everybody, month-to-month, short tenure."""
    return {
        "majority_class": F.lit(False),
        "flag_everyone": F.lit(True),
        "rule_month_to_month": month_to_month_flag(spec),
        f"rule_tenure_lt_{months}m": short_tenure_flag(spec, months),
    }


def all_baselines(df: DataFrame, spec: ChurnSpec = TELECOM, months: int = 6) -> DataFrame:
    """The four baselines side by side over all labelled rows."""
    return rule_scores(df, baseline_rules(spec, months), spec)


def score_counts(df: DataFrame, group_cols=GROUP, score: str = "score", label: str = "label") -> DataFrame:
    """Churners (``pos``) and stayers (``neg``) per group and distinct score.

    The compact form every score metric is computed from: one shuffle of the
    scored rows, combined map-side, after which a model's rows are reduced
    to one row per distinct score.
    """
    return df.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        (F.count("*") - F.sum(F.col(label))).cast("long").alias("neg"),
    )


def brier_from_counts(counts: DataFrame, group_cols=GROUP) -> DataFrame:
    """Mean of (score - label)^2 per group from per-score counts."""
    s = F.col("score")
    sq = F.col("pos") * (F.lit(1.0) - s) * (F.lit(1.0) - s) + F.col("neg") * s * s
    return counts.groupBy(*group_cols).agg((F.sum(sq) / F.sum(F.col("pos") + F.col("neg"))).alias("brier"))


def brier_score(df: DataFrame, group_cols=GROUP, score: str = "score", label: str = "label") -> DataFrame:
    """Mean squared difference between probability and label, per group."""
    return brier_from_counts(score_counts(df, group_cols, score, label), group_cols)


def confusion_from_counts(counts: DataFrame, threshold: float, group_cols=GROUP) -> DataFrame:
    """tp, fp, fn, tn per group for the decision ``score >= threshold``."""
    flag = F.col("score") >= F.lit(threshold)
    return counts.groupBy(*group_cols).agg(
        F.sum(F.when(flag, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(flag, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(flag, 0).otherwise(F.col("pos"))).cast("long").alias("fn"),
        F.sum(F.when(flag, 0).otherwise(F.col("neg"))).cast("long").alias("tn"),
    )


def score_distribution(df: DataFrame, group_cols=GROUP, score: str = "score", label: str = "label",
                       buckets: int = DEFAULT_SCORE_BUCKETS) -> DataFrame:
    """Per group and distinct score: positives, negatives, and both counted at or above it.

    Exact for any scores; the value buckets only spread the work. Scores are
    assumed to lie mostly in [0, 1]; values outside fall in the end buckets,
    which keeps the result exact but less parallel.
    """
    return distribution_from_counts(score_counts(df, group_cols, score, label), group_cols, buckets)


def distribution_from_counts(counts: DataFrame, group_cols=GROUP, buckets: int = DEFAULT_SCORE_BUCKETS) -> DataFrame:
    """Per-score counts with churners and stayers scoring at or above each
    score, and the group's totals ``P`` and ``N``."""
    g = list(group_cols)
    dist = counts
    bucket = F.least(
        F.greatest(F.floor(F.col("score") * F.lit(float(buckets))), F.lit(0)), F.lit(buckets - 1)
    ).cast("int")
    dist = dist.withColumn("__b", bucket)
    per_bucket = dist.groupBy(*g, "__b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    above = Window.partitionBy(*g).orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g,
        "__b",
        F.coalesce(F.sum("bp").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bn").over(above), F.lit(0)).alias("neg_above"),
        F.sum("bp").over(whole).alias("P"),
        F.sum("bn").over(whole).alias("N"),
    )
    inside = (
        Window.partitionBy(*g, "__b")
        .orderBy(F.col("score").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = dist.join(offsets, [*g, "__b"])
    return joined.select(
        *g,
        "score",
        "pos",
        "neg",
        (F.col("pos_above") + F.sum("pos").over(inside)).alias("pos_ge"),
        (F.col("neg_above") + F.sum("neg").over(inside)).alias("neg_ge"),
        "P",
        "N",
    )


def rank_metrics(df: DataFrame, group_cols=GROUP, score: str = "score", label: str = "label",
                 buckets: int = DEFAULT_SCORE_BUCKETS) -> DataFrame:
    """Exact ROC-AUC (ties half) and average precision per group.

    ROC-AUC is NULL when a class is absent; average precision is NULL with no
    positives. Both are sums over distinct scores, so they are unchanged by
    any strictly increasing transform of the scores.
    """
    return rank_from_counts(score_counts(df, group_cols, score, label), group_cols, buckets)


def rank_from_counts(counts: DataFrame, group_cols=GROUP, buckets: int = DEFAULT_SCORE_BUCKETS) -> DataFrame:
    """ROC-AUC and average precision per group from per-score counts."""
    g = list(group_cols)
    d = distribution_from_counts(counts, g, buckets)
    pos = F.col("pos").cast("double")
    neg_below = (F.col("N") - F.col("neg_ge")).cast("double")
    sums = d.groupBy(*g).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(pos * (neg_below + F.col("neg").cast("double") / F.lit(2.0))).alias("auc_sum"),
        F.sum(pos * F.col("pos_ge").cast("double") / (F.col("pos_ge") + F.col("neg_ge")).cast("double")).alias("ap_sum"),
    )
    return sums.select(
        *g,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("auc_sum") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("ap_sum") / F.col("P").cast("double")).alias("pr_auc"),
    )


def roc_auc_binned(df: DataFrame, group_cols=GROUP, score: str = "score", label: str = "label",
                   bins: int = 100_000) -> DataFrame:
    """Approximate ROC-AUC from a fixed histogram of scores in [0, 1].

    Pairs in different bins are ordered exactly; pairs sharing a bin count one
    half. The error is at most half the share of (positive, negative) pairs
    that share a bin, reported as ``max_error``. No window touches rows: the
    histogram has at most ``bins`` rows per group.
    """
    g = list(group_cols)
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = df.groupBy(*g, b.alias("__b")).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        (F.count("*") - F.sum(F.col(label))).cast("long").alias("neg"),
    )
    below = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    sums = cum.groupBy(*g).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("s"),
        F.sum(F.col("pos").cast("double") * F.col("neg").cast("double")).alias("tied"),
    )
    pairs = F.col("P").cast("double") * F.col("N").cast("double")
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return sums.select(
        *g,
        F.when(ok, F.col("s") / pairs).alias("roc_auc"),
        F.when(ok, F.col("tied") / pairs / F.lit(2.0)).alias("max_error"),
    )
