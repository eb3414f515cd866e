"""What a model is worth to a retention campaign, on held-out rows.

Rows are those of ``metrics.holdout_rows``. Every report first reduces them to
counts per score, or to one row per group, so a hot customer or a hot score
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import safe_ratio
from churnkit.operators.metrics import GROUP, distribution_from_counts, score_counts
from churnkit.operators.reports import with_contract_rule
from churnkit.operators.thresholds import cost_column, grid_from_counts, optimal_from_grid, with_costs
from churnkit.spec import CONTRACTS, TELECOM, ChurnSpec


def calibration_by_score_band(rows: DataFrame, bands: int = 10) -> DataFrame:
    """Mean score and churn rate per score band, with each model's mean gap."""
    g = list(GROUP)
    # A score of exactly k/bands opens band k; comparing avoids rounding.
    band = sum(((F.col("score") >= F.lit(k / bands)).cast("int") for k in range(1, bands)), F.lit(0))
    found = score_counts(rows, g).groupBy(*g, band.alias("band")).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("long").alias("rows"),
        F.sum(F.col("score") * (F.col("pos") + F.col("neg"))).alias("total"),
        F.sum("pos").alias("churners"),
    ).select(*g, "band", "rows", (F.col("total") / F.col("rows")).alias("mean_score"),
             (F.col("churners") / F.col("rows")).alias("churn_rate"))
    model = Window.partitionBy(*g)
    gap = F.sum(F.abs(F.col("mean_score") - F.col("churn_rate")) * F.col("rows")).over(model)
    return found.withColumn("calibration_error", gap / F.sum("rows").over(model))


def contacts_to_match_rule(rows: DataFrame, subscribers: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """The highest score at which a model catches as many churners as the rule.

    Every distinct score is a candidate. Running counts are taken within ranges of
    scores, so no task holds all of a model's.
    """
    g = list(GROUP)
    per_score = with_contract_rule(rows, subscribers, spec).groupBy(*g, "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("pos"),
        F.count_if("rule_flag").alias("flagged"), F.count_if(F.col("rule_flag") & (F.col("label") == 1)).alias("caught"))
    totals = per_score.groupBy(*g).agg(
        F.sum("n").alias("rows"), F.sum("pos").alias("churners"), F.sum("flagged").alias("rule_contacts"),
        F.sum("caught").alias("rule_caught"))
    reached = distribution_from_counts(per_score.select(*g, "score", "pos", (F.col("n") - F.col("pos")).alias("neg")), g) \
        .select(*g, "score", (F.col("pos_ge") + F.col("neg_ge")).alias("contacts"), F.col("pos_ge").alias("found"))
    best = reached.join(totals, g).where((F.col("rule_caught") > 0) & (F.col("found") >= F.col("rule_caught"))) \
        .groupBy(*g).agg(F.max(F.struct("score", "contacts", "found")).alias("best"))
    contacts = F.coalesce("best.contacts", F.lit(0))
    return totals.join(best, g, "left").select(
        *g, "rows", "churners", "rule_contacts", "rule_caught", F.col("best.score").alias("threshold"),
        contacts.alias("model_contacts"), F.coalesce("best.found", F.lit(0)).alias("model_caught"),
        (F.col("rule_contacts") - contacts).alias("contacts_saved"))


def _one_value(subscribers: DataFrame, column: str, spec: ChurnSpec) -> list:
    """Aggregates for the value that all export rows of a customer share, else NULL."""
    c = F.col(column)
    return [F.when((F.count(F.lit(1)) == F.count(c)) & (F.min(c) == F.max(c)), F.min(c)).alias(column)]


def threshold_by_segment(rows: DataFrame, subscribers: DataFrame, runs: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Least-cost threshold per model and contract type, beside the model's common one.

    A customer whose export rows disagree, or hold no known contract type, is in
    the NULL group.
    """
    known = subscribers.groupBy(F.col(spec.key).alias("Customer_ID")).agg(*_one_value(subscribers, spec.contract_col, spec))
    contract = F.when(F.col(spec.contract_col).isin(*CONTRACTS), F.col(spec.contract_col))
    # An empty text stands for the NULL group while groups are joined.
    placed = rows.join(known, "Customer_ID", "left").withColumn("contract", F.coalesce(contract, F.lit("")))
    g, s = list(GROUP), [*GROUP, "contract"]
    grid = grid_from_counts(score_counts(placed, s), s)
    whole = grid.groupBy(*g, "k", "threshold").agg(
        *[F.sum(c).alias(c) for c in ("rows", "positives", "flagged", "caught")])
    common = optimal_from_grid(whole, runs, g).select(*g, "threshold")
    at_common = with_costs(grid, runs).join(common, [*g, "threshold"]) \
        .select(*s, cost_column().cast("double").alias("common_cost"))
    return optimal_from_grid(grid, runs, s).join(at_common, s).select(
        *g, F.nullif("contract", F.lit("")).alias("contract"), "rows", F.col("positives").alias("churners"), "threshold",
        "expected_cost", safe_ratio(F.col("flagged"), F.col("rows")).alias("flagged_share"),
        safe_ratio(F.col("caught"), F.col("positives")).alias("recall"), "common_cost")


def retention_uplift(rows: DataFrame, subscribers: DataFrame, runs: DataFrame, model: str,
                     spec: ChurnSpec = TELECOM) -> DataFrame:
    """Contacts, costs and churners' revenue per state: the model at its least-cost
    threshold against the month-to-month rule.

    A customer's revenue is the highest of its export rows, 0 if none is known.
    """
    rows = rows.where(F.col("model_name") == F.lit(model))
    best = optimal_from_grid(grid_from_counts(score_counts(rows)), runs).select("run_id", F.col("threshold").alias("at"))
    revenue = F.max(F.when(~F.isnan("Total_Revenue"), F.col("Total_Revenue"))).cast("decimal(20,2)")
    known = subscribers.groupBy(F.col(spec.key).alias("Customer_ID")).agg(
        *_one_value(subscribers, "State", spec), revenue.alias("revenue"))
    flagged, rule = F.col("score") >= F.col("at"), F.col("rule_flag")
    churner = F.col("label") == 1
    held = with_contract_rule(rows, subscribers, spec).join(known, "Customer_ID", "left").join(F.broadcast(best), "run_id")
    gain = F.when(churner & flagged & ~rule, F.col("revenue")).when(churner & rule & ~flagged, -F.col("revenue"))
    counts = held.groupBy("run_id", F.col("State").alias("state")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(churner).alias("churners"),
        F.count_if(flagged).alias("model_contacts"), F.count_if(rule).alias("rule_contacts"),
        F.count_if(churner & ~flagged).alias("model_missed"), F.count_if(churner & ~rule).alias("rule_missed"),
        F.coalesce(F.sum(gain), F.lit(0)).cast("decimal(20,2)").alias("revenue_gain"))
    costed = counts.join(runs.select("run_id", "intervention_cost", "missed_churner_cost"), "run_id")
    for who in ("model", "rule"):
        cost = F.col(f"{who}_contacts") * F.col("intervention_cost") + F.col(f"{who}_missed") * F.col("missed_churner_cost")
        costed = costed.withColumn(f"{who}_cost", cost.cast("double"))
    return costed.select("run_id", "state", "customers", "churners", "model_contacts", "rule_contacts", "model_cost",
                         "rule_cost", (F.col("rule_cost") - F.col("model_cost")).alias("saving"), "revenue_gain")
