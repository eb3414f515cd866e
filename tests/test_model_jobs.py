"""The model jobs with their full settings, on the smallest tables. Fits are shared between the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit.operators import metrics
from churnkit.operators.models import MODEL_NAMES
from churnkit.plans import modelling, training
from churnkit.spec import TELECOM


@pytest.mark.parametrize("job", [modelling.random_forest_balanced, modelling.random_forest, modelling.gradient_boosting,
                                 modelling.boosting_subsampled])
def test_scores_all_test_rows(spark, sf001, job):
    out = job(spark, sf001).persist()
    _, test = modelling.split_feature_frame(spark, sf001)
    rows = out.select(TELECOM.key, "label")
    assert rows.exceptAll(test.select(rows.columns)).count() == 0 and out.count() == test.count()
    assert out.where("churn_probability between 0 and 1").count() == test.count()
    scores = out.select(F.lit(1).alias("run_id"), F.lit("m").alias("model_name"), F.col("churn_probability").alias("score"), "label")
    assert metrics.rank_metrics(scores).first()["roc_auc"] > 0.70


def test_leaderboard_holds_every_model_at_both_thresholds(spark, sf001):
    rows = training.leaderboard(spark, sf001).collect()
    by_model = {}
    for row in rows:
        by_model.setdefault(row["model_name"], []).append(row)
    assert set(by_model) == set(MODEL_NAMES) and all(len(both) == 2 for both in by_model.values())
    for both in by_model.values():
        fixed, tuned = sorted(both, key=lambda r: r["variant"] != "threshold_0.5")
        assert fixed["threshold"] == 0.5 and tuned["expected_cost"] <= fixed["expected_cost"]


def test_feature_importance_ranks_every_feature(spark, sf001):
    rows = training.feature_importance(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert {r["feature"] for r in rows} == set(TELECOM.features)
    assert sum(r["importance"] for r in rows) == pytest.approx(1)
    assert all(a["importance"] >= b["importance"] >= 0 for a, b in zip(rows, rows[1:]))
    assert "Contract" in {r["feature"] for r in rows[:5]}
