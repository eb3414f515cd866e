"""Scorer quality in service, and loading an export whose keys repeat, on small tables."""

from __future__ import annotations

import math
import tempfile

import pytest
from churnkit.operators import clean
from churnkit.plans import etl
from churnkit.sources.files import latest_table, write_csv
from churnkit.spec import SUBSCRIBER_SCHEMA


def test_key_problems(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 1), ("", 1), ("  ", 2), ("a ", 3)],
                                 "Customer_ID string, Age int")
    got = {(r.Customer_ID, r.Age): r.reason for r in clean.with_key_problem(rows).collect()}
    assert got == {("a", 1): None, ("a ", 3): None, ("b", 1): "conflicting_key", ("b", 2): "conflicting_key",
                   (None, 1): "blank_key", ("", 1): "blank_key", ("  ", 2): "blank_key"}


def test_clean_load_from_table_and_csv(spark, odd_dir):
    raw = spark.read.schema(SUBSCRIBER_SCHEMA).parquet(f"{odd_dir}/subscribers.parquet")
    out = tempfile.mkdtemp(prefix="churnkit-test-")
    loaded = etl.clean_export_load(spark, odd_dir, out_dir=out)
    kept, rejected = loaded.count(), latest_table(spark, f"{out}/quarantine")
    assert kept == loaded.select("Customer_ID").distinct().count() > 0
    assert kept + rejected.count() == raw.distinct().count()
    assert rejected.drop("reason").exceptAll(raw).count() == 0
    write_csv(raw, f"{out}/export")
    from_csv = etl.clean_export_load(spark, odd_dir, out_dir=out, csv_path=f"{out}/export")
    assert from_csv.exceptAll(loaded).count() == 0 and from_csv.count() == kept
    with pytest.raises(etl.LoadGateError):
        etl.clean_export_load(spark, odd_dir, out_dir=out, min_rows=10**9)
    assert latest_table(spark, f"{out}/production").count() == kept
