"""Hand-derived cases for decision, cost and rank metrics, and their edges."""

from __future__ import annotations

import math

import pytest

from churnkit.operators import metrics, reports, thresholds


def _runs(spark, miss=8.0, ratios=(2.0, 4.0, 6.0, 8.0, 10.0, 15.0, 20.0)):
    return spark.createDataFrame(
        [(1, None, 1.0, miss, 0.2, 42, list(ratios), None)],
        "run_id long, started_at timestamp, intervention_cost double, missed_churner_cost double, "
        "test_size double, split_seed int, cost_ratios array<double>, note string",
    )


def _scores(spark, labels, scores, model="m"):
    rows = [(1, model, f"c{i}", y, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "run_id long, model_name string, Customer_ID string, label int, score double")


def test_rank_metrics_four_rows(spark):
    df = _scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    r = metrics.rank_metrics(df).collect()[0]
    assert r["roc_auc"] == pytest.approx(0.75)
    assert r["pr_auc"] == pytest.approx(0.8333333333333333)
    b = metrics.brier_score(df).collect()[0]["brier"]
    assert b == pytest.approx(0.158125)


def test_lowest_threshold_wins_ties(spark):
    df = _scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    best = thresholds.optimal_threshold(df, _runs(spark)).collect()[0]
    assert best["threshold"] == pytest.approx(0.11)
    assert best["expected_cost"] == pytest.approx(3.0)


def test_score_on_grid_point_is_flagged(spark):
    df = _scores(spark, [1, 0], [0.15, 0.149999])
    curve = thresholds.threshold_curve(df, _runs(spark))
    at = {round(r["threshold"], 2): r for r in curve.collect()}
    assert at[0.15]["flagged_share"] == pytest.approx(0.5)
    assert at[0.16]["flagged_share"] == pytest.approx(0.0)
    assert len(at) == 99


def test_curve_monotone_and_complete(spark, sf01):
    rows = metrics.holdout_rows(spark.read.parquet(f"{sf01}/holdout_scores.parquet"))
    runs = spark.read.parquet(f"{sf01}/training_runs.parquet")
    curve = thresholds.threshold_curve(rows, runs).orderBy("run_id", "model_name", "threshold").collect()
    by = {}
    for r in curve:
        by.setdefault((r["run_id"], r["model_name"]), []).append(r)
    for pts in by.values():
        assert len(pts) == 99
        for a, b in zip(pts, pts[1:]):
            assert b["flagged_share"] <= a["flagged_share"] and b["recall"] <= a["recall"]


def test_sensitivity_threshold_never_rises_with_ratio(spark, sf01):
    rows = metrics.holdout_rows(spark.read.parquet(f"{sf01}/holdout_scores.parquet"))
    runs = spark.read.parquet(f"{sf01}/training_runs.parquet")
    sens = thresholds.cost_sensitivity(rows, runs).orderBy("run_id", "model_name", "cost_ratio").collect()
    by = {}
    for r in sens:
        by.setdefault((r["run_id"], r["model_name"]), []).append(r["optimal_threshold"])
    for ts in by.values():
        assert all(b <= a for a, b in zip(ts, ts[1:]))


def test_all_scores_equal(spark):
    df = _scores(spark, [0, 1, 0, 1], [0.3, 0.3, 0.3, 0.3])
    r = metrics.rank_metrics(df).collect()[0]
    assert r["roc_auc"] == pytest.approx(0.5)
    assert r["pr_auc"] == pytest.approx(0.5)


def test_single_class_gives_null_auc(spark):
    df = _scores(spark, [0, 0, 0], [0.1, 0.5, 0.9])
    r = metrics.rank_metrics(df).collect()[0]
    assert r["roc_auc"] is None and r["pr_auc"] is None
    curve = thresholds.threshold_curve(df, _runs(spark)).collect()
    assert all(p["recall"] == 0.0 for p in curve)


def test_empty_input(spark):
    df = _scores(spark, [], [])
    assert metrics.rank_metrics(df).count() == 0
    assert thresholds.optimal_threshold(df, _runs(spark)).count() == 0


def test_null_scores_are_left_out(spark):
    raw = spark.createDataFrame(
        [(1, "m", "a", "test", "Churned", 0.9, None), (1, "m", "b", "test", "Stayed", None, None),
         (1, "m", "c", "test", "Stayed", 0.2, None), (1, "m", "c", "test", "Stayed", 0.2, None)],
        "run_id long, model_name string, Customer_ID string, split string, actual_status string, "
        "score double, scored_at timestamp",
    )
    rows = metrics.holdout_rows(raw)
    assert rows.count() == 2
    assert metrics.rank_metrics(rows).collect()[0]["roc_auc"] == pytest.approx(1.0)


def test_rank_metrics_exact_across_buckets(spark):
    # Scores spread over many value buckets and ties; compare with brute force.
    import random

    rnd = random.Random(7)
    labels = [rnd.randint(0, 1) for _ in range(400)]
    scores = [round(rnd.random(), 3) for _ in range(400)]
    df = _scores(spark, labels, scores).repartition(5)
    got = metrics.rank_metrics(df, buckets=64).collect()[0]
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got["roc_auc"] == pytest.approx(auc, abs=1e-12)
    ap = 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 1)
        allk = sum(1 for x in scores if x >= s)
        gain = sum(1 for x, y in zip(scores, labels) if x == s and y == 1)
        ap += gain / len(pos) * tp / allk
    assert got["pr_auc"] == pytest.approx(ap, abs=1e-12)
    approx = metrics.roc_auc_binned(df, bins=1000).collect()[0]
    assert abs(approx["roc_auc"] - auc) <= approx["max_error"] + 1e-12


@pytest.mark.parametrize(
    "labels,flags,miss,cost",
    [([1, 0, 1, 0], [1, 1, 0, 0], 8.0, 10.0), ([1, 1, 0, 0], [0, 0, 0, 0], 8.0, 16.0),
     ([1, 1, 0, 0], [1, 1, 1, 1], 8.0, 4.0), ([1, 1, 0, 0], [1, 0, 0, 0], 2.0, 3.0),
     ([1, 1, 0, 0], [1, 0, 0, 0], 20.0, 21.0)],
)
def test_expected_cost_cases(spark, labels, flags, miss, cost):
    df = _scores(spark, labels, [0.9 if f else 0.1 for f in flags])
    got = reports.expected_cost(df, _runs(spark, miss), 0.5).collect()[0]
    assert got["expected_cost"] == pytest.approx(cost)


def test_confusion_matrix_fills_empty_cells(spark):
    df = _scores(spark, [1, 1], [0.9, 0.8])
    cells = {(r["actual"], r["predicted"]): r["count"] for r in reports.confusion_matrix(df).collect()}
    assert cells == {(1, 1): 2, (1, 0): 0, (0, 1): 0, (0, 0): 0}


def test_stability_needs_two_ratios(spark):
    df = _scores(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    sens = thresholds.cost_sensitivity(df, _runs(spark, ratios=(8.0,)))
    r = thresholds.threshold_stability(sens).collect()[0]
    assert r["threshold_std"] is None and r["stable"] is None


def test_results_do_not_depend_on_partitioning(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/holdout_scores.parquet")
    runs = spark.read.parquet(f"{sf01}/training_runs.parquet")
    a = reports.holdout_leaderboard(metrics.holdout_rows(raw), runs)
    b = reports.holdout_leaderboard(metrics.holdout_rows(raw.repartition(13, "score")), runs)
    ra = sorted(a.collect())
    rb = sorted(b.collect())
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert u == v
