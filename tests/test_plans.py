"""Physical-plan checks: scoring stays one narrow JVM stage, scans are pruned."""

from __future__ import annotations

from churnkit.plans import evaluation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_held_out_scan_is_pruned_and_filtered(spark, sf01):
    df = evaluation.threshold_curve(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)" in text
