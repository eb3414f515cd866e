"""Training jobs: leaderboard, calibration, the scoring bundle and reports.

A training run is one ``training_runs`` row: its split seed and test size
decide the split, its costs the cost-optimal thresholds. Model scores on the
test rows are shaped like ``holdout_scores`` (run, model, customer, score,
label), so the same evaluation operators rank fitted models and published
scores alike.
"""

from __future__ import annotations

import os
import platform
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from importlib.metadata import version

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.columns import month_to_month_flag
from churnkit.functions.scorer import load_scorer, with_churn_probability
from churnkit.operators import calibration, clean, metrics, models, reports, scoring, thresholds
from churnkit.operators.models import MODEL_NAMES, churn_probability
from churnkit.plans.modelling import SEED, TEST_SIZE, data_key, fitted_model, split_feature_frame
from churnkit.session import materialize, new_run_dir
from churnkit.sources.files import read_json, write_csv, write_json
from churnkit.sources.tables import scorer_bundles, scorer_terms, scoring_requests, subscribers, training_runs
from churnkit.spec import TELECOM

CALIBRATED_SUFFIX = "_calibrated"
TRAINED_MANIFEST = ("model_name string, threshold double, members int, numeric_features array<string>, "
                    "categorical_features array<string>, dtypes map<string,string>, spark_version string, "
                    "library_versions map<string,string>")
#: Libraries whose versions are stored with a model, besides Python's own.
LIBRARIES = ("pyspark", "numpy", "pandas", "pyarrow")

# Calibrated ensembles, reused within the application like fitted models.
_ENSEMBLES: dict = {}


def calibrated_ensemble(spark: SparkSession, data_dir: str, model: str, run: dict, folds: int = 5):
    """The five-fold isotonic calibration of ``model`` on the run's training split."""
    key = data_key(spark, data_dir, run["split_seed"], run["test_size"]) + (model, folds)
    if key not in _ENSEMBLES:
        train, _ = split_feature_frame(spark, data_dir, seed=run["split_seed"], test_size=run["test_size"])
        _ENSEMBLES[key] = calibration.calibrate(train, model, folds, seed=run["split_seed"])
    return _ENSEMBLES[key]


def run_settings(spark: SparkSession, data_dir: str, run_id: int | None = None) -> dict:
    """One training run's settings; the earliest run when none is named."""
    runs = training_runs(spark, data_dir)
    if run_id is not None:
        runs = runs.where(F.col("run_id") == F.lit(run_id))
    rows = runs.orderBy("started_at", "run_id").limit(1).collect()
    if not rows:
        raise ValueError(f"no training run {run_id!r}")
    return rows[0].asDict()


def _run_frame(spark: SparkSession, data_dir: str, run: dict) -> DataFrame:
    return training_runs(spark, data_dir).where(F.col("run_id") == F.lit(run["run_id"]))


def _scores(model_scores: DataFrame, run_id: int, name: str) -> DataFrame:
    return model_scores.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(name).alias("model_name"),
        TELECOM.key,
        F.col("churn_probability").alias("score"),
        "label",
    )


def fit_zoo(spark: SparkSession, data_dir: str, run: dict, names=MODEL_NAMES, parallelism: int | None = None):
    """Fit every named model on the run's training split.

    The models are independent, so up to ``parallelism`` (default all) are
    fitted concurrently, each as its own Spark jobs. Returns (train rows,
    test rows, fitted models by name, test scores of all models stored in
    the shared folder).
    """
    seed, size = run["split_seed"], run["test_size"]
    train, test = split_feature_frame(spark, data_dir, seed=seed, test_size=size)
    with ThreadPoolExecutor(max_workers=parallelism or len(names)) as pool:
        fits = list(pool.map(lambda name: fitted_model(spark, data_dir, name, seed, size), names))
    fitted = dict(zip(names, fits))
    parts = []
    for name in names:
        parts.append(_scores(models.predict(fitted[name], test), run["run_id"], name))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return train, test, fitted, materialize(scores)


def leaderboard(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Fit the six classifiers and score each at 0.5 and at its cost-optimal threshold."""
    run = run_settings(spark, data_dir, run_id)
    _, _, _, scores = fit_zoo(spark, data_dir, run)
    return reports.holdout_leaderboard(scores, _run_frame(spark, data_dir, run))


def isotonic_calibration(spark: SparkSession, data_dir: str, model: str | None = None,
                         run_id: int | None = None, folds: int = 5) -> DataFrame:
    """Test rows scored by the five-fold isotonic calibration of the winning model.

    The winner is the classifier of least expected cost on the run's test rows;
    ``model`` names another one to calibrate.

    Columns: Customer_ID, label, raw_probability (mean of the members'
    uncalibrated outputs) and churn_probability (mean of calibrated ones).
    """
    run = run_settings(spark, data_dir, run_id)
    _, test = split_feature_frame(spark, data_dir, seed=run["split_seed"], test_size=run["test_size"])
    if model is None:
        _, _, _, scores = fit_zoo(spark, data_dir, run)
        model = reports.select_winner(scores, _run_frame(spark, data_dir, run)).collect()[0]["model_name"]
    ensemble = calibrated_ensemble(spark, data_dir, model, run, folds)
    scored = ensemble.predict(test, raw="raw_probability")
    return scored.select(TELECOM.key, "label", "raw_probability", "churn_probability")


def feature_importance(spark: SparkSession, data_dir: str, model: str = "random_forest_notebook",
                       run_id: int | None = None) -> DataFrame:
    """Source features ranked by the fitted forest's importance.

    The design vector's slot names come from its column metadata; one-hot
    slots are summed back to their source column.
    """
    run = run_settings(spark, data_dir, run_id)
    train, _ = split_feature_frame(spark, data_dir, seed=run["split_seed"], test_size=run["test_size"])
    fitted = fitted_model(spark, data_dir, model, run["split_seed"], run["test_size"])
    forest = fitted.stages[-1]
    # The design stages name the slots; no row has to be scored for that.
    meta = PipelineModel(fitted.stages[:-1]).transform(train.limit(1)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in meta.values():
        for attr in group:
            names[attr["idx"]] = attr["name"].split("__")[0]
    importances = forest.featureImportances.toArray().tolist()
    rows = [(names.get(i, str(i)), float(v)) for i, v in enumerate(importances)]
    slots = spark.createDataFrame(rows, "feature string, importance double")
    per_source = slots.groupBy("feature").agg(F.sum("importance").alias("importance"))
    from pyspark.sql import Window

    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return per_source.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "feature", "importance")


def save_bundle(path: str, model: PipelineModel, threshold: float, model_name: str,
                frame: DataFrame, spark: SparkSession) -> None:
    """Store the fitted pipeline with a manifest: threshold, name, spec and dtypes."""
    model.write().save(os.path.join(path, "pipeline"))
    manifest = spark.createDataFrame(
        [(
            model_name,
            float(threshold),
            list(TELECOM.numeric),
            list(TELECOM.categorical),
            {c: t for c, t in frame.dtypes if c in TELECOM.features},
            spark.version,
        )],
        "model_name string, threshold double, numeric_features array<string>, "
        "categorical_features array<string>, dtypes map<string,string>, spark_version string",
    )
    write_json(manifest, os.path.join(path, "manifest"))


def load_bundle(spark: SparkSession, path: str):
    """(pipeline, manifest dict) of a stored bundle."""
    manifest = read_json(
        spark,
        os.path.join(path, "manifest"),
        "model_name string, threshold double, numeric_features array<string>, "
        "categorical_features array<string>, dtypes map<string,string>, spark_version string",
    ).collect()[0].asDict()
    return PipelineModel.load(os.path.join(path, "pipeline")), manifest


def check_bundle_types(manifest: dict, rows: DataFrame) -> None:
    """Fail when the rows' feature types differ from those the bundle was fitted on."""
    got = dict(rows.dtypes)
    bad = {c: (t, got.get(c)) for c, t in manifest["dtypes"].items() if got.get(c) != t}
    if bad:
        raise ValueError(f"feature types differ from the bundle's (saved, given): {bad}")


def score_with_bundle(pipeline: PipelineModel, manifest: dict, rows: DataFrame) -> DataFrame:
    """Score rows with a stored bundle after checking their types against it."""
    check_bundle_types(manifest, rows)
    out = pipeline.transform(rows)
    prob = churn_probability(out)
    return out.select(
        TELECOM.key,
        prob.alias("churn_probability"),
        (prob >= F.lit(manifest["threshold"])).alias("will_churn"),
        F.lit(manifest["threshold"]).alias("threshold"),
        F.lit(manifest["model_name"]).alias("model_name"),
    )


def model_bundle(spark: SparkSession, data_dir: str, model: str = "gradient_boosting",
                 run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit, pick the cost-optimal threshold, save, reload and rescore the test rows.

    Returns each test row's probability from the fitted model and from the
    reloaded bundle, and whether they are identical.
    """
    run = run_settings(spark, data_dir, run_id)
    out_dir = out_dir or new_run_dir(spark, "model_bundle")
    _, test = split_feature_frame(spark, data_dir, seed=run["split_seed"], test_size=run["test_size"])
    fitted = fitted_model(spark, data_dir, model, run["split_seed"], run["test_size"])
    scored = fitted.transform(test)
    before = materialize(scored.select(*test.columns, churn_probability(scored).alias("__before")))
    scores = _scores(before.withColumnRenamed("__before", "churn_probability"), run["run_id"], model)
    best = thresholds.optimal_threshold(scores, _run_frame(spark, data_dir, run)).collect()[0]
    save_bundle(out_dir, fitted, best["threshold"], model, test, spark)

    pipeline, manifest = load_bundle(spark, out_dir)
    check_bundle_types(manifest, before)
    rescored = pipeline.transform(before)
    after = churn_probability(rescored)
    return rescored.select(
        TELECOM.key,
        F.col("label").cast("int").alias("label"),
        F.col("__before").alias("churn_probability"),
        after.alias("reloaded_probability"),
        (F.col("__before") == after).alias("identical"),
        F.lit(manifest["threshold"]).alias("threshold"),
        F.lit(manifest["model_name"]).alias("model_name"),
    )


def model_training(spark: SparkSession, data_dir: str, run_id: int | None = None,
                   out_dir: str | None = None, names=MODEL_NAMES, tune_on: str = "test") -> DataFrame:
    """The full training job for one run.

    Splits labelled subscribers, fits the six classifiers, ranks them at 0.5
    and at their cost-optimal thresholds, calibrates the winner with five
    isotonic folds, sweeps its thresholds and cost ratios, and saves the
    calibrated scoring bundle with leaderboard, curve, sensitivity and
    summary reports, the no-model baselines and the acceptance checks of the
    same test rows. Returns the leaderboard including the calibrated model.

    ``tune_on`` says which rows choose thresholds and the winner: 'test', as
    published, or 'validation' (see ``tuned_on_validation``).
    """
    if tune_on not in ("test", "validation"):
        raise ValueError(f"tune_on must be 'test' or 'validation', not {tune_on!r}")
    if tune_on == "validation":
        return tuned_on_validation(spark, data_dir, run_id, out_dir, names)
    run = run_settings(spark, data_dir, run_id)
    return _trained(spark, data_dir, run, out_dir or new_run_dir(spark, "model_training"), names).board


@dataclass(frozen=True)
class _Trained:
    """What a training run leaves: its test rows, every model's scores of them and who won."""

    test: DataFrame
    scores: DataFrame
    winner: str
    board: DataFrame


def _trained(spark: SparkSession, data_dir: str, run: dict, out_dir: str, names) -> _Trained:
    """Train and calibrate for one run, and store the bundle and all reports under ``out_dir``."""
    runs = _run_frame(spark, data_dir, run)
    _, test, _, scores = fit_zoo(spark, data_dir, run, names)

    winner = reports.select_winner(scores, runs).collect()[0]["model_name"]
    ensemble = calibrated_ensemble(spark, data_dir, winner, run, 5)
    calibrated_name = winner + CALIBRATED_SUFFIX
    cal_scores = materialize(_scores(ensemble.predict(test), run["run_id"], calibrated_name))
    all_scores = scores.unionByName(cal_scores)

    board = materialize(reports.holdout_leaderboard(all_scores, runs))
    curve = thresholds.threshold_curve(cal_scores, runs)
    sensitivity = thresholds.cost_sensitivity(cal_scores, runs)
    best = thresholds.optimal_threshold(cal_scores, runs).collect()[0]

    ensemble.save(os.path.join(out_dir, "bundle", "members"))
    versions = {"python": platform.python_version(), **{name: version(name) for name in LIBRARIES}}
    bundle_manifest = spark.createDataFrame(
        [(calibrated_name, float(best["threshold"]), len(ensemble.members), list(TELECOM.numeric), list(TELECOM.categorical),
          {c: t for c, t in test.dtypes if c in TELECOM.features}, spark.version, versions)],
        TRAINED_MANIFEST,
    )
    write_json(bundle_manifest, os.path.join(out_dir, "bundle", "manifest"))
    write_csv(board, os.path.join(out_dir, "reports", "leaderboard"), single_file=True)
    write_csv(curve, os.path.join(out_dir, "reports", "threshold_curve"), single_file=True)
    write_csv(sensitivity, os.path.join(out_dir, "reports", "cost_sensitivity"), single_file=True)
    write_csv(_baselines(test), os.path.join(out_dir, "reports", "baselines"))
    checks = reports.acceptance_checks(all_scores, subscribers(spark, data_dir), runs, boosted=winner,
                                       calibrated=calibrated_name)
    write_json(checks, os.path.join(out_dir, "reports", "acceptance_checks"))
    summary = reports.training_summary(all_scores, runs, calibrated=calibrated_name)
    write_json(summary, os.path.join(out_dir, "reports", "summary"))
    return _Trained(test, all_scores, winner, board)


def _baselines(test: DataFrame) -> DataFrame:
    """The no-model rules on test rows, which carry a label instead of a status."""
    status = F.when(F.col("label") == 1, TELECOM.positive).otherwise("Stayed")
    return metrics.all_baselines(test.withColumn(TELECOM.target, status))


def retraining_review(spark: SparkSession, data_dir: str, out_dir: str | None = None, names=MODEL_NAMES) -> DataFrame:
    """The newly trained model beside the published scorers and the no-model rules.

    One row per contender over the same held-out rows: the rules, the new
    ``winner`` and ``winner_calibrated`` at their cost-optimal thresholds, and
    each published scorer at its own. Costs are those of the latest training
    run. The calibrated winner is saved under ``out_dir`` with the leaderboard,
    baselines, acceptance checks, summary and this comparison, so a scorer can
    be replaced, or kept, on the strength of it.
    """
    out_dir = out_dir or new_run_dir(spark, "retraining_review")
    latest = training_runs(spark, data_dir).orderBy(F.desc("started_at"), F.desc("run_id")).first().asDict()
    run = latest | {"split_seed": SEED, "test_size": TEST_SIZE}
    runs, made = _run_frame(spark, data_dir, run), _trained(spark, data_dir, run, out_dir, names)

    contender = F.when(F.col("model_name") == made.winner, "winner").otherwise("winner_calibrated")
    new = made.scores.where(F.col("model_name").isin(made.winner, made.winner + CALIBRATED_SUFFIX)) \
        .select("run_id", contender.alias("model_name"), "score", "label")
    chosen = thresholds.optimal_threshold(new, runs).select("run_id", "model_name", "threshold")

    # Rules count as scores of 0 and 1.
    rules = {name: F.coalesce(flag, F.lit(False)).cast("double") for name, flag in metrics.baseline_rules().items()}
    others, limits = made.test.withColumns(rules), dict.fromkeys(rules, 0.5)
    bundles, terms = scorer_bundles(spark, data_dir), scorer_terms(spark, data_dir)
    for row in bundles.select("bundle_id").collect():
        scorer, name = load_scorer(bundles, terms, row.bundle_id), f"published_{row.bundle_id}"
        others, limits[name] = with_churn_probability(others, scorer, name), scorer.threshold
    run_id = F.lit(run["run_id"]).cast("long").alias("run_id")
    known = others.select(run_id, "label", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model_name"), F.col(name).alias("score")) for name in limits])))
    fixed = spark.createDataFrame(list(limits.items()), "model_name string, threshold double").withColumn("run_id", run_id)

    card = reports.scorecard_at(materialize(new.unionByName(known)), chosen.unionByName(fixed), runs, "review")
    modelled = ~F.col("model_name").isin(*rules)
    review = materialize(card.select(
        F.col("model_name").alias("contender"), F.when(modelled, F.col("threshold")).alias("threshold"),
        "precision", "recall", "flagged_share", "expected_cost", F.when(modelled, F.col("roc_auc")).alias("roc_auc")))
    write_csv(review, os.path.join(out_dir, "reports", "review"), single_file=True)
    return review


def load_trained(spark: SparkSession, path: str) -> tuple[calibration.CalibratedEnsemble, dict]:
    """The calibrated model that ``model_training`` saved, and its manifest."""
    manifest = read_json(spark, os.path.join(path, "manifest"), TRAINED_MANIFEST)
    manifest = manifest.collect()[0].asDict()
    return calibration.CalibratedEnsemble.load(os.path.join(path, "members"), manifest["members"]), manifest


def score_with_trained_model(spark: SparkSession, data_dir: str, bundle_dir: str | None = None,
                             out_dir: str | None = None, names=MODEL_NAMES) -> DataFrame:
    """Score newly joined subscribers and valid scoring requests with the trained model.

    ``bundle_dir`` names a saved model; without it one is trained and saved
    first. The model is always used as loaded from storage, and rows whose
    feature types differ from the saved ones are refused. Predictions and
    rejected requests, as sent with their reasons, are stored under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "trained_scores")
    if bundle_dir is None:
        model_training(spark, data_dir, out_dir=os.path.join(out_dir, "training"), names=names)
        bundle_dir = os.path.join(out_dir, "training", "bundle")
    ensemble, manifest = load_trained(spark, bundle_dir)

    joined = clean.inference_frame(subscribers(spark, data_dir)).select(
        F.lit("subscriber").alias("source"), F.lit(None).cast("long").alias("request_id"),
        F.col(TELECOM.key).alias("customer_ref"), *TELECOM.features)
    requests = scoring_requests(spark, data_dir)
    valid, _ = scoring.split_valid(requests)
    sent = valid.select(F.lit("request").alias("source"), "request_id", "customer_ref",
                        *clean.feature_columns(valid))
    for rows in (joined, sent):
        check_bundle_types(manifest, rows)
    scored = ensemble.predict(joined.unionByName(sent))
    scored.select(
        "source", "request_id", "customer_ref", "churn_probability",
        (F.col("churn_probability") >= F.lit(manifest["threshold"])).alias("will_churn"),
        F.lit(manifest["threshold"]).alias("threshold"), F.lit(manifest["model_name"]).alias("model_name"),
        month_to_month_flag(TELECOM).alias("rule_baseline_would_flag"),
    ).write.parquet(os.path.join(out_dir, "predictions"))
    rejected = scoring.with_reasons(requests.withColumn("request", F.struct(*requests.columns)))
    rejected.where(F.size("reasons") > 0).select("request.*", "reasons").write.parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "predictions"))


def tuned_on_validation(spark: SparkSession, data_dir: str, run_id: int | None = None,
                        out_dir: str | None = None, names=MODEL_NAMES, folds: int = 5) -> DataFrame:
    """Training with thresholds and the winner chosen on a validation split.

    The training rows are split again (same seed and share, stratified) into
    fitting and validation rows. Models are fitted on the fitting rows; each
    model's cost-optimal threshold and the winner come from the validation
    rows; the leaderboard scores the untouched test rows at 0.5 and at the
    validation thresholds. The winner is then calibrated on the fitting rows
    and its threshold chosen on validation as well.
    """
    from churnkit.operators.splits import assign_split

    run = run_settings(spark, data_dir, run_id)
    out_dir = out_dir or new_run_dir(spark, "model_training")
    runs = _run_frame(spark, data_dir, run)
    train, test = split_feature_frame(spark, data_dir, seed=run["split_seed"], test_size=run["test_size"])
    parts = max(1, train.rdd.getNumPartitions())
    halves = materialize(assign_split(train, seed=run["split_seed"], test_size=run["test_size"]).repartition(parts))
    fit_rows = halves.where(F.col("split") == "train").drop("split")
    val_rows = halves.where(F.col("split") == "test").drop("split")

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        fitted = dict(zip(names, pool.map(lambda n: models.fit_model(fit_rows, n), names)))

    def scores_on(rows, extra=None):
        frames = [_scores(models.predict(fitted[n], rows), run["run_id"], n) for n in names]
        if extra is not None:
            frames.append(extra)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return materialize(out)

    val_scores = scores_on(val_rows)
    winner = reports.select_winner(val_scores, runs).collect()[0]["model_name"]
    ensemble = calibration.calibrate(fit_rows, winner, folds, seed=run["split_seed"])
    cal_name = winner + CALIBRATED_SUFFIX
    val_all = val_scores.unionByName(_scores(ensemble.predict(val_rows), run["run_id"], cal_name))
    test_all = scores_on(test, _scores(ensemble.predict(test), run["run_id"], cal_name))

    chosen = thresholds.optimal_threshold(val_all, runs).select("run_id", "model_name", "threshold")
    half = chosen.select("run_id", "model_name", F.lit(0.5).alias("threshold"))
    board = materialize(
        reports.scorecard_at(test_all, half, runs, "threshold_0.5").unionByName(
            reports.scorecard_at(test_all, chosen, runs, "cost_optimal")
        )
    )
    write_csv(board, os.path.join(out_dir, "reports", "leaderboard"), single_file=True)
    return board
