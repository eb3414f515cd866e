"""Campaign reports against the reports that they must add up to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit.operators import campaigns, splits
from churnkit.plans import evaluation


def test_segment_costs_add_up_to_the_common_threshold(spark, sf01):
    parts = evaluation.threshold_by_segment(spark, sf01).toPandas()
    assert (parts["expected_cost"] <= parts["common_cost"] + 1e-9).all()
    whole = evaluation.optimal_threshold(spark, sf01).toPandas().set_index(["run_id", "model_name"])["expected_cost"]
    assert (parts.groupby(["run_id", "model_name"])["common_cost"].sum() - whole).abs().max() < 1e-6


def test_uplift_adds_up_to_the_strategies(spark, sf01):
    states = evaluation.retention_uplift(spark, sf01).groupBy("run_id").agg(
        F.sum("model_cost").alias("model"), F.sum("rule_cost").alias("rule_month_to_month")).collect()
    costs = {(r.run_id, r.strategy): r.expected_cost for r in evaluation.strategy_comparison(spark, sf01).collect()}
    for r in states:
        assert r.model == costs[r.run_id, "model"] and r.rule_month_to_month == costs[r.run_id, "rule_month_to_month"]


def test_bands_and_matching_threshold(spark):
    rows = spark.createDataFrame(
        [(1, "m", f"c{k}", s, y) for k, (s, y) in enumerate([(0.3, 1), (0.29, 0), (0.9, 1), (1.0, 0), (0.9, 1)])],
        "run_id bigint, model_name string, Customer_ID string, score double, label int")
    bands = {r.band: (r.rows, r.churn_rate) for r in campaigns.calibration_by_score_band(rows).collect()}
    assert bands == {3: (1, 1.0), 2: (1, 0.0), 9: (3, pytest.approx(2 / 3))}
    # The rule flags c2 and c3: one churner, whom scores from 0.9 on catch too.
    subs = spark.createDataFrame([(f"c{k}", "Month-to-Month" if k in (2, 3) else "One Year") for k in range(5)],
                                 "Customer_ID string, Contract string")
    r = campaigns.contacts_to_match_rule(rows, subs).first()
    assert (r.rule_contacts, r.rule_caught, r.threshold, r.model_contacts, r.model_caught, r.contacts_saved) \
        == (2, 1, 0.9, 3, 2, -1)


def test_training_bound_keeps_class_shares(spark):
    rows = spark.range(1000).select(F.col("id").alias("x"), (F.col("id") % 4 == 0).cast("int").alias("label"))
    kept = splits.bounded(rows, 200).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in kept} == {0: 150, 1: 50}
    assert splits.bounded(rows, None).count() == 1000
