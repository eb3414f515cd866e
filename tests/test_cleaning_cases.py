"""Baselines on the ten-row toy table, coercion errors and audit edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit.operators import audit, clean, metrics, profile
from churnkit.spec import TELECOM, ChurnSpec, SpecError, assert_no_banned_features

TOY = [
    ("Month-to-Month", 1, "Churned"), ("Month-to-Month", 3, "Churned"), ("Month-to-Month", 5, "Churned"),
    ("Month-to-Month", 30, "Stayed"), ("Month-to-Month", 25, "Stayed"),
    ("One Year", 20, "Stayed"), ("One Year", 15, "Stayed"),
    ("Two Year", 40, "Churned"), ("Two Year", 60, "Stayed"), ("Two Year", 50, "Stayed"),
]


def test_toy_baselines(spark):
    df = spark.createDataFrame(TOY, "Contract string, Tenure_in_Months int, Customer_Status string")
    got = {r["name"]: r for r in metrics.all_baselines(df).collect()}
    expect = {
        "majority_class": (0.6, 0.0, 0.0, 0.0, 0.0),
        "flag_everyone": (0.4, 0.4, 1.0, 0.5714285714285715, 1.0),
        "rule_month_to_month": (0.7, 0.6, 0.75, 0.6666666666666666, 0.5),
        "rule_tenure_lt_6m": (0.9, 1.0, 0.75, 0.8571428571428571, 0.3),
    }
    for name, vals in expect.items():
        r = got[name]
        for field, v in zip(("accuracy", "precision", "recall", "f1", "flagged_share"), vals):
            assert r[field] == pytest.approx(v), (name, field)


def test_null_inputs_never_flag(spark):
    df = spark.createDataFrame(
        [(None, None, "Churned"), ("month-to-month", 2, "Stayed")],
        "Contract string, Tenure_in_Months int, Customer_Status string",
    )
    got = {r["name"]: r for r in metrics.all_baselines(df).collect()}
    assert got["rule_month_to_month"]["flagged_share"] == 0.0
    assert got["rule_tenure_lt_6m"]["flagged_share"] == 0.5


def _subscribers(spark, sf001):
    return spark.read.parquet(f"{sf001}/subscribers.parquet")


def test_string_and_boolean_yes_no_give_same_features(spark, sf001):
    df = _subscribers(spark, sf001).where(F.col("Customer_Status").isin("Churned", "Stayed"))
    yes_no = [c for c in TELECOM.categorical if c not in ("Gender", "State", "Value_Deal", "Internet_Type",
                                                         "Contract", "Payment_Method")]
    as_bool = df.withColumns({c: F.when(F.col(c) == "Yes", True).when(F.col(c) == "No", False) for c in yes_no})
    a = clean.feature_frame(df)
    b = clean.feature_frame(as_bool)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fills_are_idempotent(spark, sf001):
    df = _subscribers(spark, sf001)
    once = clean.production_rows(df)
    twice = clean.production_rows(once)
    assert once.exceptAll(twice).count() == 0


def test_missing_column_is_named(spark, sf001):
    df = _subscribers(spark, sf001).drop("Contract")
    with pytest.raises(SpecError, match="Contract"):
        clean.coerce_categoricals(df)


def test_unparseable_numeric_is_named(spark):
    # A made-up two-row table: one charge is a word, one is missing.
    df = spark.createDataFrame(
        [("a", "Churned", "seventy"), ("b", "Stayed", None)], "Customer_ID string, Customer_Status string, Monthly_Charge string"
    )
    spec = ChurnSpec(numeric=("Monthly_Charge",), categorical=())
    with pytest.raises(clean.CoercionError, match="seventy"):
        clean.coerce_numerics(df, spec)


def test_banned_features_refused():
    with pytest.raises(SpecError):
        assert_no_banned_features(["Age", "Churn_Reason"], TELECOM)
    with pytest.raises(SpecError):
        ChurnSpec(banned=())
    with pytest.raises(SpecError):
        ChurnSpec(intervention_cost=5.0, missed_churner_cost=1.0)
    with pytest.raises(SpecError):
        ChurnSpec(fills={"Value_Deal": False})


def test_identical_rows_with_nulls_count_once(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    assert audit.duplicate_rows(df).collect()[0]["exact_duplicate_rows"] == 1


def test_null_keys_count_as_one_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "Customer_ID string")
    r = audit.duplicate_keys(df).collect()[0]
    assert (r["n_rows"], r["duplicate_customer_ids"], r["repeated_keys"]) == (3, 1, 1)


def test_null_group_counted_and_shown_as_zero(spark):
    df = spark.createDataFrame([("Male",), (None,), ("Female",), (None,)], "Gender string")
    a = {r["value"]: r["total_count"] for r in profile.category_share(df, ["Gender"]).collect()}
    b = {r["value"]: r["total_count"] for r in profile.category_share_nonnull(df, ["Gender"]).collect()}
    assert a[None] == 2 and b[None] == 0 and a["Male"] == b["Male"] == 1


def test_leakage_profile_flags_churn_columns(spark, sf001):
    rows = profile.leakage_profile(_subscribers(spark, sf001)).where("leaks").select("column_name").distinct()
    assert {r[0] for r in rows.collect()} <= {"Churn_Category", "Churn_Reason"}


def test_typical_profile_ties_go_to_smallest(spark):
    df = spark.createDataFrame(
        [("Stayed", 3, "b"), ("Stayed", 1, "a"), ("Churned", 3, "a"), ("Churned", 1, "b"), ("Joined", 9, "z")],
        "Customer_Status string, Age int, Gender string",
    )
    spec = ChurnSpec(numeric=("Age",), categorical=("Gender",))
    r = profile.typical_profile(df, spec).collect()[0]
    assert (r["Age"], r["Gender"]) == (1, "a")
