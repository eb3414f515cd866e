"""Bringing spellings together, against counting by hand and a plain version."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from churnkit.operators.spellings import bare, replace_spellings, spelling_changes
from churnkit.plans import etl
from helpers import data_root


def test_made_up_spellings(spark):
    # Values made up for the test: case, blanks, marks, accents in one or two characters, and ties.
    status = ["Churned"] * 3 + ["churned", "Stayed ", "Stayed", "Month to Month", "Month-to-Month", "Month-to-Month",
                                "Café", "Cafe\u0301", "Cafe\u0301", "Cafe", "", " - ", None, "M", "Male"]
    rows = spark.createDataFrame([(i, s, "a") for i, s in enumerate(status)], "id int, status string, same string")
    changes = spelling_changes(rows, ["status", "same"])
    assert {tuple(r) for r in changes.collect()} == {
        ("status", "churned", "Churned", 1), ("status", "Stayed ", "Stayed", 1),
        ("status", "Month to Month", "Month-to-Month", 1), ("status", "Café", "Cafe\u0301", 1),
        ("status", "", None, 1), ("status", " - ", None, 1)}
    after = replace_spellings(rows, changes)
    assert after.columns == rows.columns
    assert [r.status for r in after.orderBy("id").collect()] == [
        "Churned", "Churned", "Churned", "Churned", "Stayed", "Stayed", *["Month-to-Month"] * 3, *["Cafe\u0301"] * 3,
        "Cafe", None, None, None, "M", "Male"]
    assert spelling_changes(after, ["status", "same"]).count() == 0
    assert replace_spellings(rows.limit(0), spelling_changes(rows.limit(0), ["status"])).count() == 0
    assert spelling_changes(rows, []).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_export(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    raw = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    before = [r.asDict() for r in raw.collect()]
    for c, kind in raw.dtypes:
        if kind == "string" and c not in ("Customer_ID", "Churn_Reason"):
            best = {}
            for value, n in Counter(r[c] for r in before if r[c] is not None).items():
                best[bare(value)] = min(best.get(bare(value), (0, "")), (-n, value))
            for r in before:
                r[c] = best[bare(r[c])][1] if r[c] is not None and bare(r[c]) else None
    after = etl.unify_spellings(spark, data_dir, out_dir=str(tmp_path))
    assert after.dtypes == raw.dtypes
    assert Counter(map(repr, (r.asDict() for r in after.collect()))) == Counter(map(repr, before))
    assert (tmp_path / "spelling_changes" / "_SUCCESS").exists()
