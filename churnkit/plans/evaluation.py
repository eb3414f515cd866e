"""Jobs over held-out scores written by training runs.

Every job reads ``holdout_scores`` once through ``holdout_rows``: test rows
with a score, exact repeats counted once, labelled 1 for churners. Costs and
cost ratios come from the run's ``training_runs`` row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import campaigns, metrics, reports, thresholds
from churnkit.sources.tables import holdout_scores, subscribers, training_runs


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.holdout_rows(holdout_scores(spark, data_dir))


def threshold_flag(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every held-out row with its contact decision ``score >= threshold``."""
    df = holdout_scores(spark, data_dir)
    return df.select(
        "run_id", "model_name", "Customer_ID", "score", (F.col("score") >= F.lit(threshold)).alias("flagged")
    )


def decision_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Counts and decision metrics of each model at a threshold."""
    return metrics.decision_metrics(_rows(spark, data_dir), threshold)


def expected_cost(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Contacts, misses and total cost of each model at a threshold."""
    return reports.expected_cost(_rows(spark, data_dir), training_runs(spark, data_dir), threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of each model."""
    return metrics.rank_metrics(_rows(spark, data_dir)).select("run_id", "model_name", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (PR-AUC) of each model."""
    return metrics.rank_metrics(_rows(spark, data_dir)).select("run_id", "model_name", "pr_auc")


def roc_auc_approx(spark: SparkSession, data_dir: str, max_error: float = 0.002,
                   bins: int = 100_000) -> DataFrame:
    """ROC-AUC from a score histogram, exact fallback where the bound is not met.

    The histogram's error bound is computed per model; a model whose bound
    exceeds ``max_error`` is recomputed exactly, so every value is within it.
    """
    rows = _rows(spark, data_dir)
    # One row per model: few enough to keep, so the scores are read again only
    # for models that miss the bound.
    found = metrics.roc_auc_binned(rows, bins=bins).select("run_id", "model_name", "roc_auc", "max_error").collect()
    schema = "run_id bigint, model_name string, roc_auc double"
    near = spark.createDataFrame(
        [(r.run_id, r.model_name, r.roc_auc) for r in found if r.max_error is None or r.max_error <= max_error], schema)
    far = [(r.run_id, r.model_name) for r in found if r.max_error is not None and r.max_error > max_error]
    if not far:
        return near
    far = F.broadcast(spark.createDataFrame(far, "run_id bigint, model_name string"))
    exact = metrics.rank_metrics(rows.join(far, ["run_id", "model_name"], "left_semi"))
    return near.unionByName(exact.select("run_id", "model_name", "roc_auc"))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of each model."""
    return metrics.brier_score(_rows(spark, data_dir))


def score_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Ten-field scorecard of each model at a threshold."""
    return reports.score_at_threshold(_rows(spark, data_dir), training_runs(spark, data_dir), threshold)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, contact share and recall of each model at 99 thresholds."""
    return thresholds.threshold_curve(_rows(spark, data_dir), training_runs(spark, data_dir))


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-cost grid threshold of each model."""
    return thresholds.optimal_threshold(_rows(spark, data_dir), training_runs(spark, data_dir))


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best threshold of each model per miss-to-contact cost ratio."""
    return thresholds.cost_sensitivity(_rows(spark, data_dir), training_runs(spark, data_dir))


def threshold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's best threshold is stable across cost ratios."""
    sens = thresholds.cost_sensitivity(_rows(spark, data_dir), training_runs(spark, data_dir))
    return thresholds.threshold_stability(sens)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Actual against predicted counts of each model."""
    return reports.confusion_matrix(_rows(spark, data_dir), threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class report of each model."""
    return reports.classification_report(_rows(spark, data_dir), threshold)


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model at 0.5 and at its cost-optimal threshold."""
    return reports.holdout_leaderboard(_rows(spark, data_dir), training_runs(spark, data_dir))


def select_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's cost-optimal uncalibrated model."""
    return reports.select_winner(_rows(spark, data_dir), training_runs(spark, data_dir))


def strategy_comparison(spark: SparkSession, data_dir: str,
                        model: str = reports.CALIBRATED) -> DataFrame:
    """Nobody, everybody, the contract rule and the model, by cost."""
    return reports.strategy_comparison(
        _rows(spark, data_dir), subscribers(spark, data_dir), training_runs(spark, data_dir), model
    )


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sanity checks on each run's held-out scores."""
    return reports.acceptance_checks(
        _rows(spark, data_dir), subscribers(spark, data_dir), training_runs(spark, data_dir)
    )


def training_summary_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per run (no files written)."""
    return reports.training_summary(_rows(spark, data_dir), training_runs(spark, data_dir))


def calibration_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed churn in ten score bands of each model: whether
    its probabilities can be taken at their word."""
    return campaigns.calibration_by_score_band(_rows(spark, data_dir))


def contacts_to_match_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few customers each model must contact to catch as many churners as the
    month-to-month rule."""
    return campaigns.contacts_to_match_rule(_rows(spark, data_dir), subscribers(spark, data_dir))


def threshold_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-optimal threshold of each model per contract type, and what one common
    threshold costs there."""
    return campaigns.threshold_by_segment(_rows(spark, data_dir), subscribers(spark, data_dir),
                                          training_runs(spark, data_dir))


def retention_uplift(spark: SparkSession, data_dir: str, model: str = reports.CALIBRATED) -> DataFrame:
    """Per state, what the model's contact list saves against the month-to-month rule."""
    return campaigns.retention_uplift(_rows(spark, data_dir), subscribers(spark, data_dir),
                                      training_runs(spark, data_dir), model)
