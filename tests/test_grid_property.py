"""The one-pass grid bin equals brute-force counting of reached thresholds."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnkit.functions.columns import grid_bin

# Scores on, and one ulp either side of, every grid point, plus arbitrary ones.
ON_GRID = [k / 100 for k in range(0, 101)]
NEAR_GRID = [math.nextafter(x, 2.0) for x in ON_GRID] + [math.nextafter(x, -1.0) for x in ON_GRID]


def _brute(score: float) -> int:
    return sum(1 for k in range(1, 100) if score >= k / 100)


def test_grid_points_and_neighbours(spark):
    values = [v for v in ON_GRID + NEAR_GRID if 0.0 <= v <= 1.0]
    df = spark.createDataFrame([(v,) for v in values], "score double")
    got = df.select("score", grid_bin(F.col("score")).alias("b")).collect()
    for r in got:
        assert r["b"] == _brute(r["score"]), r["score"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=1, max_size=50))
def test_random_scores(spark, scores):
    df = spark.createDataFrame([(v,) for v in scores], "score double")
    for r in df.select("score", grid_bin(F.col("score")).alias("b")).collect():
        assert r["b"] == _brute(r["score"])
