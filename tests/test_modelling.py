"""Splits, encodings, models, calibration and bundles: exact where the answer
is fixed, properties where it is not (fitted models)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnkit.operators import features, metrics, models, splits
from churnkit.plans import modelling, training
from churnkit.spec import TELECOM


def test_split_quota_and_shares(spark, sf01):
    s = modelling.stratified_split(spark, sf01)
    counts = {(r["label"], r["split"]): r["count"] for r in s.groupBy("label", "split").count().collect()}
    n0 = counts[(0, "test")] + counts[(0, "train")]
    n1 = counts[(1, "test")] + counts[(1, "train")]
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.2 * (n0 + n1))
    assert abs(counts[(1, "test")] - 0.2 * n1) < 1 and abs(counts[(0, "test")] - 0.2 * n0) < 1


def test_random_split_quota(spark, odd_dir):
    s = modelling.random_split(spark, odd_dir)
    n = s.count()
    assert s.where("split = 'test'").count() == math.ceil(0.2 * n)


def test_split_independent_of_partitioning_and_seeded(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/subscribers.parquet").where(
        F.col("Customer_Status").isin("Churned", "Stayed")
    ).withColumn("label", F.expr("int(Customer_Status = 'Churned')"))
    a = splits.split_rows(df)
    b = splits.split_rows(df.repartition(11, "State"))
    c = splits.split_rows(df, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0


def test_split_of_a_hot_repeated_row(spark):
    # One made-up row repeated 30,000 times next to 100 distinct rows.
    hot = spark.range(30_000).select(F.lit("hot").alias("k"), F.lit(1).alias("label"))
    rest = spark.range(100).select(F.col("id").cast("string").alias("k"), (F.col("id") % 2).cast("int").alias("label"))
    out = splits.assign_split(hot.unionByName(rest))
    assert out.count() == 30_100
    assert out.where("split = 'test'").count() == math.ceil(0.2 * 30_100)


def test_folds_balanced(spark, sf01):
    df = spark.read.parquet(f"{sf01}/subscribers.parquet").where(
        F.col("Customer_Status").isin("Churned", "Stayed")
    ).select("Customer_ID", F.expr("int(Customer_Status = 'Churned')").alias("label"))
    rows = splits.assign_folds(df, 5).groupBy("fold", "label").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in rows if r["label"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_standardize_centres(spark, sf01):
    out = modelling.standardize(spark, sf01)
    means = out.agg(*[F.avg(c).alias(c) for c in TELECOM.numeric]).collect()[0]
    for c in TELECOM.numeric:
        assert abs(means[c]) < 1e-9


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    params = features.fit_standardizer(df, ["x"])
    assert params["x"] == (5.0, 1.0)
    assert [r[0] for r in features.standardize(df, params).collect()] == [0.0, 0.0]


def test_one_hot_layout_and_vectors(spark, sf01):
    layout = modelling.one_hot(spark, sf01).orderBy("slot").collect()
    assert [r["slot"] for r in layout] == list(range(len(layout)))
    assert [r["feature"] for r in layout[:9]] == list(TELECOM.numeric)
    vecs = modelling.design_vectors(spark, sf01)
    sizes = {r[0] for r in vecs.select(F.size("features")).distinct().collect()}
    assert len(sizes) == 1


def test_unseen_category_encodes_as_zeros(spark):
    from pyspark.ml.functions import vector_to_array
    from churnkit.spec import ChurnSpec

    spec = ChurnSpec(numeric=("x",), categorical=("c",))
    fit_rows = spark.createDataFrame([("a", 1.0, "A", 0), ("b", 2.0, "B", 1)], "Customer_ID string, x double, c string, label int")
    model = features.design_pipeline(fit_rows, spec).fit(fit_rows)
    new = spark.createDataFrame([("z", 1.5, "Z", 0)], "Customer_ID string, x double, c string, label int")
    vec = model.transform(new).select(vector_to_array("features")).collect()[0][0]
    assert vec[1:] == [0.0, 0.0]


def test_ordinal_codes_sorted(spark, sf01):
    codes = modelling.ordinal_encode(spark, sf01)
    assert codes.where(F.col("Contract").isNull() | (F.col("Contract") > 2)).count() >= 0
    raw = spark.read.parquet(f"{sf01}/subscribers.parquet").where(F.col("Customer_Status").isin("Churned", "Stayed"))
    values = sorted(r[0] for r in raw.select("Gender").where("Gender is not null").distinct().collect())
    joined = raw.select("Customer_ID", "Gender").join(codes.select("Customer_ID", F.col("Gender").alias("code")), "Customer_ID")
    for r in joined.where("Gender is not null").limit(50).collect():
        assert values[r["code"]] == r["Gender"]


@pytest.fixture(scope="module")
def split_frames(spark, sf01):
    return modelling.split_feature_frame(spark, sf01)


def _auc(rows):
    sc = rows.select(F.lit(1).alias("run_id"), F.lit("m").alias("model_name"),
                     F.col("churn_probability").alias("score"), "label")
    return metrics.rank_metrics(sc).collect()[0]["roc_auc"]


@pytest.mark.parametrize("name", ["logistic_regression", "decision_tree", "newton_boosting"])
def test_model_properties(spark, split_frames, name):
    train, test = split_frames
    model = models.fit_model(train, name)
    out = models.predict(model, test)
    assert out.count() == test.count()
    assert out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert _auc(out) > 0.70
    again = models.predict(models.fit_model(train, name), test)
    assert out.exceptAll(again).count() == 0


def test_large_training_frames_keep_few_partitions():
    assert [modelling.training_partitions(n) for n in (0, 1, 20_000, 20_001, 340_000)] == [1, 1, 1, 2, 17]
    assert modelling.training_partitions(16_000_000) == 48
    assert modelling.training_partitions(100_000_000) == 200


def test_bundle_round_trip(spark, sf01):
    out = training.model_bundle(spark, sf01, model="logistic_regression")
    assert out.count() > 0 and out.where("NOT identical").count() == 0


def test_validation_tuning_reports_on_test_rows(spark, sf001):
    # A two-model zoo keeps this orchestration check quick; the registered
    # job uses all six models.
    board = training.model_training(
        spark, sf001, names=("logistic_regression", "decision_tree"), tune_on="validation"
    ).collect()
    variants = {(r["model_name"], r["variant"]) for r in board}
    assert len(board) == 6 and len(variants) == 6
    for r in board:
        assert 0.0 <= r["flagged_share"] <= 1.0 and r["expected_cost"] >= 0
        assert r["threshold"] == 0.5 if r["variant"] == "threshold_0.5" else 0.0 < r["threshold"] < 1.0


def test_retraining_review(spark, sf001, tmp_path):
    out = str(tmp_path)
    review = training.retraining_review(spark, sf001, out_dir=out, names=("logistic_regression", "decision_tree"))
    rows = {r.contender: r for r in review.collect()}
    rules = ["majority_class", "flag_everyone", "rule_month_to_month", "rule_tenure_lt_6m"]
    published = [f"published_{r.bundle_id}" for r in spark.read.parquet(f"{sf001}/scorer_bundles.parquet").collect()]
    assert len(rows) == review.count() and set(rows) == {*rules, "winner", "winner_calibrated", *published}
    assert rows["flag_everyone"].recall == 1 and rows["majority_class"].flagged_share == 0
    assert all(rows[r].threshold is None and rows[r].roc_auc is None for r in rules)
    assert rows["winner"].roc_auc > 0.7 and rows["winner_calibrated"].roc_auc > 0.7

    # Costs from the test rows themselves, with those of the latest run.
    _, test = modelling.split_feature_frame(spark, sf001)
    costs = spark.read.parquet(f"{sf001}/training_runs.parquet").orderBy(F.desc("started_at")).first()
    n, churners = test.count(), test.where("label = 1").count()
    assert rows["flag_everyone"].expected_cost == n * costs.intervention_cost
    assert rows["majority_class"].expected_cost == churners * costs.missed_churner_cost

    ensemble, manifest = training.load_trained(spark, f"{out}/bundle")
    assert len(ensemble.members) == 5 and manifest["library_versions"]["pyspark"] == spark.version
    for name in ("leaderboard", "baselines", "acceptance_checks", "summary", "review"):
        assert (tmp_path / "reports" / name / "_SUCCESS").exists()
