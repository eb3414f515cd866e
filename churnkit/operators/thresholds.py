"""Threshold sweeps: the cost curve, the cost-optimal threshold and its stability.

The grid is k/100 for k = 1..99 and a row is flagged at k when its unrounded
score is at least k/100. Rather than 99 passes over the scores, each row is
binned once by how many grid points it reaches; a per-group histogram of at
most 100 (bin, churners, rows) entries then gives flagged and caught counts
at every grid point. That one histogram serves the curve, the optimum, the
cost-sensitivity sweep and any decision metric at a grid threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import grid_bin, grid_value, safe_ratio
from churnkit.operators.metrics import GROUP, rank_metrics, score_counts

GRID_STEPS = 100


def grid_counts(df: DataFrame, group_cols=GROUP, score: str = "score", label: str = "label",
                steps: int = GRID_STEPS) -> DataFrame:
    """Per group and grid point: rows, churners, flagged rows and flagged churners.

    Columns: group columns, ``k``, ``threshold`` (k/steps), ``rows``,
    ``positives``, ``flagged``, ``caught``. All ``steps - 1`` grid points are
    present even when nothing changes between them.
    """
    return grid_from_counts(score_counts(df, group_cols, score, label), group_cols, steps)


def grid_from_counts(counts: DataFrame, group_cols=GROUP, steps: int = GRID_STEPS) -> DataFrame:
    """``grid_counts`` from per-score counts (see ``metrics.score_counts``)."""
    g = list(group_cols)
    hist = counts.groupBy(*g, grid_bin(F.col("score"), steps).alias("bin")).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("long").alias("n"), F.sum("pos").cast("long").alias("pos")
    )
    per_group = hist.groupBy(*g).agg(
        F.collect_list(F.struct("bin", "n", "pos")).alias("hist"),
        F.sum("n").alias("rows"),
        F.sum("pos").alias("positives"),
    )
    zero = F.lit(0).cast("long")
    grid = per_group.select(*g, "hist", "rows", "positives", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("k"))
    reached = F.filter(F.col("hist"), lambda h: h["bin"] >= F.col("k"))
    return grid.select(
        *g,
        "k",
        grid_value(F.col("k"), steps).alias("threshold"),
        "rows",
        "positives",
        F.aggregate(reached, zero, lambda acc, h: acc + h["n"]).alias("flagged"),
        F.aggregate(reached, zero, lambda acc, h: acc + h["pos"]).alias("caught"),
    )


def with_costs(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each run's contact and miss costs (training_runs is one row per run)."""
    costs = runs.select("run_id", "intervention_cost", "missed_churner_cost")
    return counts.join(costs, "run_id")


def cost_column(contact_cost="intervention_cost", miss_cost="missed_churner_cost"):
    """flagged x contact cost + missed churners x miss cost."""
    missed = F.col("positives") - F.col("caught")
    contact = F.col(contact_cost) if isinstance(contact_cost, str) else contact_cost
    miss = F.col(miss_cost) if isinstance(miss_cost, str) else miss_cost
    return F.col("flagged") * contact + missed * miss


def threshold_curve(df: DataFrame, runs: DataFrame, group_cols=GROUP, steps: int = GRID_STEPS) -> DataFrame:
    """Expected cost, flagged share and recall at every grid threshold."""
    return curve_from_grid(grid_counts(df, group_cols, steps=steps), runs, group_cols)


def curve_from_grid(grid: DataFrame, runs: DataFrame, group_cols=GROUP) -> DataFrame:
    """The threshold curve from grid counts."""
    counts = with_costs(grid, runs)
    return counts.select(
        *group_cols,
        "threshold",
        cost_column().cast("double").alias("expected_cost"),
        safe_ratio(F.col("flagged"), F.col("rows")).alias("flagged_share"),
        safe_ratio(F.col("caught"), F.col("positives")).alias("recall"),
    )


def _least_cost(frame: DataFrame, keys) -> DataFrame:
    """Row of least ``expected_cost`` per key; the lowest threshold wins ties."""
    best = frame.groupBy(*keys).agg(
        F.min(F.struct("expected_cost", "threshold", "flagged_share", "recall")).alias("best")
    )
    return best.select(*keys, "best.threshold", "best.expected_cost", "best.flagged_share", "best.recall")


def optimal_threshold(df: DataFrame, runs: DataFrame, group_cols=GROUP, steps: int = GRID_STEPS) -> DataFrame:
    """The grid threshold of least expected cost per group (lowest on ties)."""
    return _least_cost(threshold_curve(df, runs, group_cols, steps), list(group_cols))


def optimal_counts(df: DataFrame, runs: DataFrame, group_cols=GROUP, steps: int = GRID_STEPS) -> DataFrame:
    """Grid counts at each group's cost-optimal threshold, with its cost."""
    return optimal_from_grid(grid_counts(df, group_cols, steps=steps), runs, group_cols)


def optimal_from_grid(grid: DataFrame, runs: DataFrame, group_cols=GROUP) -> DataFrame:
    """``optimal_counts`` from grid counts."""
    counts = with_costs(grid, runs).withColumn("expected_cost", cost_column().cast("double"))
    best = counts.groupBy(*group_cols).agg(
        F.min(F.struct("expected_cost", "threshold", "rows", "positives", "flagged", "caught",
                       "intervention_cost", "missed_churner_cost")).alias("b")
    )
    return best.select(*group_cols, "b.*")


def cost_sensitivity(df: DataFrame, runs: DataFrame, group_cols=GROUP, steps: int = GRID_STEPS) -> DataFrame:
    """Best threshold, flagged share and recall per miss-to-contact cost ratio.

    For ratio r the miss cost is r times the contact cost. Ratios come from
    each run's ``cost_ratios`` list.
    """
    return sensitivity_from_grid(grid_counts(df, group_cols, steps=steps), runs, group_cols)


def sensitivity_from_grid(grid: DataFrame, runs: DataFrame, group_cols=GROUP) -> DataFrame:
    """``cost_sensitivity`` from grid counts."""
    counts = grid
    ratios = runs.select(
        "run_id", "intervention_cost", F.explode(F.array_distinct("cost_ratios")).alias("cost_ratio")
    )
    swept = counts.join(ratios, "run_id").select(
        *group_cols,
        "cost_ratio",
        "threshold",
        cost_column("intervention_cost", F.col("intervention_cost") * F.col("cost_ratio"))
        .cast("double")
        .alias("expected_cost"),
        safe_ratio(F.col("flagged"), F.col("rows")).alias("flagged_share"),
        safe_ratio(F.col("caught"), F.col("positives")).alias("recall"),
    )
    best = _least_cost(swept, [*group_cols, "cost_ratio"])
    return best.select(
        *group_cols, "cost_ratio", F.col("threshold").alias("optimal_threshold"), "flagged_share", "recall"
    )


def threshold_stability(sensitivity: DataFrame, group_cols=GROUP, limit: float = 0.15) -> DataFrame:
    """Sample deviation of the optimal thresholds across cost ratios; stable below ``limit``."""
    return sensitivity.groupBy(*group_cols).agg(
        F.stddev_samp("optimal_threshold").alias("threshold_std")
    ).withColumn("stable", F.col("threshold_std") < F.lit(limit))


def tested_decisions(scores: DataFrame, runs: DataFrame, group_cols) -> DataFrame:
    """Decisions on each group's 'test' rows at the threshold of least cost on its 'tune' rows.

    ``scores`` has the group columns, ``part``, ``score`` and ``label``; ``runs`` is one
    training run, whose costs hold for all. A group without 'tune' rows gets the
    threshold 0.5. Columns: the group's, rows, positives, flagged, caught,
    expected_cost and roc_auc (NULL without both classes).
    """
    g = list(group_cols)
    run = runs.first()
    tuned = optimal_threshold(scores.where("part = 'tune'").withColumn("run_id", F.lit(run["run_id"])), runs, ["run_id", *g])
    tested = scores.where("part = 'test'")
    flagged = F.col("score") >= F.coalesce("threshold", F.lit(0.5))
    counts = tested.join(tuned.select(*g, "threshold"), g, "left").groupBy(*g).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives"), F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & (F.col("label") == 1)).alias("caught"))
    cost = cost_column(F.lit(run["intervention_cost"]), F.lit(run["missed_churner_cost"])).cast("double")
    return counts.withColumn("expected_cost", cost).join(rank_metrics(tested, g).select(*g, "roc_auc"), g, "left")
