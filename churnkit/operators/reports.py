"""Model reports over held-out scores: scorecards, leaderboard, winner, checks.

All reports start from per-group aggregates (grid counts, rank metrics,
Brier), which are a handful of rows per model; joins between them are joins
of small aggregated frames on (run_id, model_name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import month_to_month_flag, safe_ratio
from churnkit.operators.metrics import (
    GROUP,
    brier_from_counts,
    confusion_counts,
    confusion_from_counts,
    metric_columns,
    rank_from_counts,
    score_counts,
)
from churnkit.operators.thresholds import (
    grid_from_counts,
    optimal_from_grid,
    sensitivity_from_grid,
    threshold_stability,
    with_costs,
)
from churnkit.spec import TELECOM, ChurnSpec

CALIBRATED = "gradient_boosting_calibrated"
CONTRACT_RULE = "rule_month_to_month"


def _counts_from_grid(frame: DataFrame) -> list:
    """tp, fp, fn, tn from grid counts."""
    return [
        F.col("caught").alias("tp"),
        (F.col("flagged") - F.col("caught")).alias("fp"),
        (F.col("positives") - F.col("caught")).alias("fn"),
        (F.col("rows") - F.col("positives") - F.col("flagged") + F.col("caught")).alias("tn"),
    ]


def expected_cost(df: DataFrame, runs: DataFrame, threshold: float = 0.5, group_cols=GROUP) -> DataFrame:
    """Contacted rows, missed churners and total cost per group at one threshold."""
    counts = confusion_counts(df, F.col("score") >= F.lit(threshold), group_cols)
    withc = counts.join(runs.select("run_id", "intervention_cost", "missed_churner_cost"), "run_id")
    contacted = F.col("tp") + F.col("fp")
    return withc.select(
        *group_cols,
        contacted.alias("contacted"),
        F.col("fn").alias("missed"),
        (contacted * F.col("intervention_cost") + F.col("fn") * F.col("missed_churner_cost"))
        .cast("double")
        .alias("expected_cost"),
    )


def score_at_threshold(df: DataFrame, runs: DataFrame, threshold: float = 0.5, group_cols=GROUP) -> DataFrame:
    """The ten-field scorecard per group at one threshold."""
    per_score = score_counts(df, group_cols)
    counts = confusion_from_counts(per_score, threshold, group_cols)
    costs = runs.select("run_id", "intervention_cost", "missed_churner_cost")
    card = counts.join(costs, "run_id").select(
        *group_cols,
        F.lit(float(threshold)).alias("threshold"),
        *metric_columns(),
        ((F.col("tp") + F.col("fp")) * F.col("intervention_cost") + F.col("fn") * F.col("missed_churner_cost"))
        .cast("double")
        .alias("expected_cost"),
    )
    ranks = rank_from_counts(per_score, group_cols)
    brier = brier_from_counts(per_score, group_cols)
    out = card.join(ranks, list(group_cols)).join(brier, list(group_cols))
    return out.select(
        *group_cols, "threshold", "accuracy", "precision", "recall", "f1",
        "roc_auc", "pr_auc", "brier", "flagged_share", "expected_cost",
    )


def holdout_leaderboard(df: DataFrame, runs: DataFrame, group_cols=GROUP) -> DataFrame:
    """Every model at threshold 0.5 and at its cost-optimal grid threshold.

    Both variants come from the same grid counts (0.5 is grid point 50), and
    grid counts, rank metrics and Brier all derive from one per-score
    aggregate, so the held-out rows are shuffled once.
    """
    g = list(group_cols)
    per_score = score_counts(df, g)
    counts = with_costs(grid_from_counts(per_score, g), runs).withColumn(
        "expected_cost",
        (F.col("flagged") * F.col("intervention_cost")
         + (F.col("positives") - F.col("caught")) * F.col("missed_churner_cost")).cast("double"),
    )
    at_half = counts.where(F.col("k") == F.lit(50)).withColumn("variant", F.lit("threshold_0.5"))
    best = counts.groupBy(*g).agg(
        F.min(F.struct("expected_cost", "threshold", "k", "rows", "positives", "flagged", "caught")).alias("b")
    ).select(*g, "b.*").withColumn("variant", F.lit("cost_optimal"))
    cols = [*g, "variant", "threshold", "rows", "positives", "flagged", "caught", "expected_cost"]
    both = at_half.select(*cols).unionByName(best.select(*cols))
    scored = both.select(*g, "variant", "threshold", "expected_cost", *_counts_from_grid(both))
    scored = scored.select(*g, "variant", "threshold", "expected_cost", *metric_columns())
    ranks = rank_from_counts(per_score, g)
    brier = brier_from_counts(per_score, g)
    out = scored.join(ranks, g).join(brier, g)
    return out.select(
        *g, "variant", "threshold", "accuracy", "precision", "recall", "f1",
        "roc_auc", "pr_auc", "brier", "flagged_share", "expected_cost",
    )


def confusion_matrix(df: DataFrame, threshold: float = 0.5, group_cols=GROUP) -> DataFrame:
    """Four (actual, predicted) cells per group, empty cells as 0."""
    counts = confusion_counts(df, F.col("score") >= F.lit(threshold), group_cols)
    cells = [
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
    ]
    return counts.select(*group_cols, F.inline(F.array(*cells)))


def classification_report(df: DataFrame, threshold: float = 0.5, group_cols=GROUP) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    c = confusion_counts(df, F.col("score") >= F.lit(threshold), group_cols)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1 = safe_ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = safe_ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = safe_ratio(s1, n), safe_ratio(s0, n)
    none = F.lit(None).cast("double")

    def row(cls, p, r, f, s):
        return F.struct(
            F.lit(cls).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            s.cast("long").alias("support"),
        )

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, safe_ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n),
    ]
    return c.select(*group_cols, F.inline(F.array(*rows)))


def select_winner(df: DataFrame, runs: DataFrame, exclude=(CALIBRATED,)) -> DataFrame:
    """Per run, the uncalibrated model of least cost at its optimal threshold.

    Ties go to the smallest model name.
    """
    rows = df.where(~F.col("model_name").isin(*exclude)) if exclude else df
    best = optimal_from_grid(grid_from_counts(score_counts(rows)), runs)
    win = best.groupBy("run_id").agg(
        F.min(F.struct("expected_cost", "model_name", "threshold")).alias("w")
    )
    return win.select("run_id", "w.model_name", "w.threshold", "w.expected_cost")


def contract_rule_by_customer(subscribers: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Per customer key: True when every export row of that key is month-to-month."""
    return subscribers.groupBy(F.col(spec.key).alias("Customer_ID")).agg(
        F.bool_and(month_to_month_flag(spec)).alias("rule_flag")
    )


def with_contract_rule(df: DataFrame, subscribers: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Held-out rows with the contract rule's decision (no export row: not flagged).

    A shuffle join on the customer key; AQE splits a key that is hot on the
    held-out side.
    """
    rule = contract_rule_by_customer(subscribers, spec)
    return df.join(rule, "Customer_ID", "left").withColumn(
        "rule_flag", F.coalesce(F.col("rule_flag"), F.lit(False))
    )


def rule_counts(df_with_rule: DataFrame, group_cols=GROUP) -> DataFrame:
    """Rows, churners, flagged and caught of the contract rule per group."""
    return df_with_rule.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        F.sum("label").cast("long").alias("positives"),
        F.count_if("rule_flag").alias("flagged"),
        F.count_if(F.col("rule_flag") & (F.col("label") == 1)).alias("caught"),
    )


def strategy_comparison(df: DataFrame, subscribers: DataFrame, runs: DataFrame,
                        model: str = CALIBRATED, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Nobody, everybody, the contract rule and the model at its optimum, per run."""
    rows = df.where(F.col("model_name") == F.lit(model))
    opt = optimal_from_grid(grid_from_counts(score_counts(rows)), runs).select(
        "run_id", "rows", "positives", "flagged", "caught"
    )
    rule = rule_counts(with_contract_rule(rows, subscribers, spec), ["run_id"])
    base = opt.alias("m").join(rule.alias("r"), "run_id").join(
        runs.select("run_id", "intervention_cost", "missed_churner_cost"), "run_id"
    )

    def strat(name, contacted, caught):
        return F.struct(
            F.lit(name).alias("strategy"),
            contacted.cast("long").alias("contacted"),
            caught.cast("long").alias("caught"),
        )

    n, pos = F.col("m.rows"), F.col("m.positives")
    entries = [
        strat("contact_nobody", F.lit(0), F.lit(0)),
        strat("contact_everyone", n, pos),
        strat(CONTRACT_RULE, F.col("r.flagged"), F.col("r.caught")),
        strat("model", F.col("m.flagged"), F.col("m.caught")),
    ]
    long = base.select(
        "run_id", "intervention_cost", "missed_churner_cost", pos.alias("positives"),
        (F.col("r.flagged") * F.col("intervention_cost")
         + (pos - F.col("r.caught")) * F.col("missed_churner_cost")).cast("double").alias("rule_cost"),
        F.inline(F.array(*entries)),
    )
    missed = F.col("positives") - F.col("caught")
    cost = (F.col("contacted") * F.col("intervention_cost") + missed * F.col("missed_churner_cost")).cast("double")
    return long.select(
        "run_id",
        "strategy",
        "contacted",
        missed.alias("missed"),
        cost.alias("expected_cost"),
        safe_ratio(F.col("caught"), F.col("positives")).alias("recall"),
        safe_ratio(F.col("caught"), F.col("contacted")).alias("precision"),
        F.try_divide(cost - F.col("rule_cost"), F.col("rule_cost")).alias("change_vs_rule"),
    )


def acceptance_checks(df: DataFrame, subscribers: DataFrame, runs: DataFrame,
                      spec: ChurnSpec = TELECOM, forest: str = "random_forest_notebook",
                      boosted: str = "gradient_boosting", calibrated: str = CALIBRATED) -> DataFrame:
    """The three sanity checks per run.

    1. No uncalibrated model at its optimum has both higher recall and lower
       flagged share than the contract rule on the same rows.
    2. The plain forest has recall under 0.70 at 0.5 and an optimum more than
       0.05 away from 0.5.
    3. Calibration moves ROC-AUC by less than 0.005 and does not raise Brier.
    """
    g = list(GROUP)
    per_score = score_counts(df, g)
    grid = grid_from_counts(per_score, g)
    opt = optimal_from_grid(grid, runs, g)
    rule = rule_counts(with_contract_rule(df, subscribers, spec), g)
    cmp = opt.alias("o").join(rule.alias("r"), g).select(
        *g,
        safe_ratio(F.col("o.caught"), F.col("o.positives")).alias("m_recall"),
        safe_ratio(F.col("o.flagged"), F.col("o.rows")).alias("m_share"),
        safe_ratio(F.col("r.caught"), F.col("r.positives")).alias("r_recall"),
        safe_ratio(F.col("r.flagged"), F.col("r.rows")).alias("r_share"),
        F.col("o.threshold").alias("opt_threshold"),
    )
    dominated = cmp.where(F.col("model_name") != F.lit(calibrated)).groupBy("run_id").agg(
        F.bool_or((F.col("m_recall") > F.col("r_recall")) & (F.col("m_share") < F.col("r_share"))).alias("dom")
    )
    half = grid.where((F.col("model_name") == F.lit(forest)) & (F.col("k") == 50))
    forest_chk = half.join(cmp.where(F.col("model_name") == F.lit(forest)), g).select(
        "run_id",
        ((safe_ratio(F.col("caught"), F.col("positives")) < F.lit(0.70))
         & (F.abs(F.col("opt_threshold") - F.lit(0.5)) > F.lit(0.05))).alias("forest_needs_threshold"),
    )
    pair = per_score.where(F.col("model_name").isin(boosted, calibrated))
    quality = rank_from_counts(pair, g).join(brier_from_counts(pair, g), g)
    cal = quality.groupBy("run_id").agg(
        F.max(F.when(F.col("model_name") == boosted, F.col("roc_auc"))).alias("auc_b"),
        F.max(F.when(F.col("model_name") == calibrated, F.col("roc_auc"))).alias("auc_c"),
        F.max(F.when(F.col("model_name") == boosted, F.col("brier"))).alias("brier_b"),
        F.max(F.when(F.col("model_name") == calibrated, F.col("brier"))).alias("brier_c"),
    ).select(
        "run_id",
        ((F.abs(F.col("auc_c") - F.col("auc_b")) < F.lit(0.005)) & (F.col("brier_c") <= F.col("brier_b")))
        .alias("calibration_harmless"),
    )
    all_runs = per_score.select("run_id").distinct()
    out = all_runs.join(dominated, "run_id", "left").join(forest_chk, "run_id", "left").join(cal, "run_id", "left")
    return out.select(
        "run_id",
        (~F.coalesce(F.col("dom"), F.lit(False))).alias("no_model_dominates_rule"),
        "forest_needs_threshold",
        "calibration_harmless",
    )


def training_summary(df: DataFrame, runs: DataFrame, calibrated: str = CALIBRATED) -> DataFrame:
    """One row per run: size, base rate, winner, calibrated quality and stability."""
    g = list(GROUP)
    per_score = score_counts(df, g)
    grid = grid_from_counts(per_score, g)
    cal_scores = per_score.where(F.col("model_name") == F.lit(calibrated))
    cal_grid = grid.where(F.col("model_name") == F.lit(calibrated))
    size = cal_scores.groupBy("run_id").agg(
        F.sum(F.col("pos") + F.col("neg")).cast("long").alias("test_rows"),
        (F.sum("pos") / F.sum(F.col("pos") + F.col("neg"))).alias("base_rate"),
    )
    opts = optimal_from_grid(grid.where(F.col("model_name") != F.lit(calibrated)), runs, g)
    win = opts.groupBy("run_id").agg(F.min(F.struct("expected_cost", "model_name", "threshold")).alias("w")).select(
        "run_id", F.col("w.model_name").alias("winner"), F.col("w.threshold").alias("winner_threshold")
    )
    opt = optimal_from_grid(cal_grid, runs, g).select(
        "run_id", F.col("expected_cost").alias("calibrated_expected_cost")
    )
    quality = rank_from_counts(cal_scores, g).join(brier_from_counts(cal_scores, g), g).select(
        "run_id", F.col("roc_auc").alias("calibrated_roc_auc"), F.col("brier").alias("calibrated_brier")
    )
    stab = threshold_stability(sensitivity_from_grid(cal_grid, runs, g)).select(
        "run_id", F.col("stable").alias("threshold_stable")
    )
    out = size.join(win, "run_id", "left").join(opt, "run_id", "left").join(quality, "run_id", "left").join(
        stab, "run_id", "left"
    )
    return out.select(
        "run_id", "test_rows", "base_rate", "winner", "winner_threshold",
        "calibrated_expected_cost", "calibrated_roc_auc", "calibrated_brier", "threshold_stable",
    )


def scorecard_at(df: DataFrame, chosen: DataFrame, runs: DataFrame, variant: str, group_cols=GROUP) -> DataFrame:
    """Leaderboard rows of each group at its own chosen threshold.

    ``chosen`` holds one threshold per group (a few rows, broadcast); the
    decision counts, rank metrics and Brier are computed on ``df``.
    """
    g = list(group_cols)
    rows = df.join(F.broadcast(chosen.select(*g, "threshold")), g)
    counts = confusion_counts(rows, F.col("score") >= F.col("threshold"), g + ["threshold"])
    costs = runs.select("run_id", "intervention_cost", "missed_churner_cost")
    card = counts.join(costs, "run_id").select(
        *g,
        F.lit(variant).alias("variant"),
        "threshold",
        *metric_columns(),
        ((F.col("tp") + F.col("fp")) * F.col("intervention_cost") + F.col("fn") * F.col("missed_churner_cost"))
        .cast("double")
        .alias("expected_cost"),
    )
    per_score = score_counts(df, g)
    out = card.join(rank_from_counts(per_score, g), g).join(brier_from_counts(per_score, g), g)
    return out.select(
        *g, "variant", "threshold", "accuracy", "precision", "recall", "f1",
        "roc_auc", "pr_auc", "brier", "flagged_share", "expected_cost",
    )
