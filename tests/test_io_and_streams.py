"""Load gate, CSV and JSON round trips, batch scoring quarantine and the stream."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import pytest

from churnkit.operators import clean
from churnkit.plans import etl
from churnkit.sources.files import read_csv, write_csv
from churnkit.sources.tables import SchemaMismatch, check_schema


def _scratch():
    return tempfile.mkdtemp(prefix="churnkit-test-", dir="/tmp")


def test_gate_refuses_repeated_keys_before_writing(spark, sf001):
    out = _scratch()
    with pytest.raises(etl.LoadGateError):
        etl.etl_load(spark, sf001, out_dir=out, gate_load=True)
    assert os.listdir(out) == []


def test_gate_row_floor(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/subscribers.parquet").dropDuplicates(["Customer_ID"]).where(
        "Customer_ID IS NOT NULL"
    )
    assert etl.gate(raw, 10)["customer_id_is_unique"]
    with pytest.raises(etl.LoadGateError, match="fewer than"):
        etl.gate(raw, 10**9)


def test_load_replaces_and_publishes_views(spark, sf001):
    out = _scratch()
    from churnkit.sources.files import latest_table

    first = etl.etl_load(spark, sf001, out_dir=out).count()
    second = etl.etl_load(spark, sf001, out_dir=out).count()
    assert first == second == spark.read.parquet(f"{sf001}/subscribers.parquet").count()
    assert latest_table(spark, os.path.join(out, "production")).count() == first
    for view in ("vw_churn_data", "vw_join_data", "vw_churn_reasons", "null_counts", "stg_churn", "prod_churn"):
        assert spark.table(view).count() >= 0


def test_schema_mismatch_fails(spark, sf001):
    from churnkit.spec import SUBSCRIBER_SCHEMA

    with pytest.raises(SchemaMismatch):
        check_schema(spark, f"{sf001}/scoring_requests.parquet", SUBSCRIBER_SCHEMA)


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up values chosen to break naive CSV handling.
    rows = [
        ("None", 'say "hi", then leave', None),
        ("", "line one\nline two", "Śelvara"),
        (" padded ", "a,b,c", "Dûnmarch"),
    ]
    schema = "a string, b string, c string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(_scratch(), "t")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_csv_equals_production(spark, odd_dir):
    prod = clean.production_rows(spark.read.parquet(f"{odd_dir}/subscribers.parquet"))
    back = etl.export_csv(spark, odd_dir, out_dir=_scratch())
    assert prod.exceptAll(back).count() == 0 and back.exceptAll(prod).count() == 0


def test_export_json_round_trip(spark, odd_dir):
    from churnkit.operators import audit

    rec = audit.audit_record(spark.read.parquet(f"{odd_dir}/subscribers.parquet"))
    back = etl.export_json(spark, odd_dir, out_dir=_scratch())
    assert back.dtypes == rec.dtypes
    assert back.collect() == rec.collect()


def test_load_is_checked_and_starts_from_csv(spark, odd_dir):
    from churnkit.sources.files import read_json, write_csv

    raw = spark.read.parquet(f"{odd_dir}/subscribers.parquet")
    out, path = _scratch(), f"{_scratch()}/export"
    write_csv(raw, path)
    loaded = etl.etl_load(spark, odd_dir, out_dir=out, csv_path=path)
    assert loaded.exceptAll(etl.fill_defaults(spark, odd_dir)).count() == 0 and loaded.count() == raw.count()
    check = read_json(spark, f"{out}/load_check", "n_rows bigint, customer_id_is_unique boolean, problems array<string>")
    assert [r.n_rows for r in check.collect()] == [raw.count()] and check.first().problems


def test_unfinished_versions_are_passed_over(spark):
    from churnkit.sources.files import latest_table, materialize_table

    path = f"{_scratch()}/table"
    materialize_table(spark.range(3), path)
    os.makedirs(f"{path}/v99999999999999999999-unfinished")
    assert latest_table(spark, path).count() == 3


def test_feature_frame_left_out_count(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/subscribers.parquet")
    left = clean.feature_rows_left_out(raw).collect()[0]
    kept = clean.feature_frame(raw).count()
    assert left["rows"] - left["rows_left_out"] == kept
