"""Modelling jobs over labelled subscribers.

Every model job takes the feature frame of labelled subscribers, splits it
with the seeded stratified split (seed 42, 20% test), fits on the training
rows and scores the test rows. The split frame is stored in the shared
folder because MLlib makes many passes over it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.columns import binary_label, is_labelled
from churnkit.operators import clean, features, models, splits
from churnkit.session import materialize, new_run_dir
from churnkit.sources.files import listing
from churnkit.sources.tables import subscribers, table_path
from churnkit.spec import TELECOM

TEST_SIZE = 0.2
SEED = 42


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    df = subscribers(spark, data_dir)
    return df.where(is_labelled(TELECOM)).withColumn("label", binary_label(TELECOM))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """(Customer_ID, label, split) of labelled rows, churn share kept in both parts."""
    return splits.split_rows(_labelled(spark, data_dir), seed=seed, test_size=test_size, stratify=True)


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """(Customer_ID, label, split) of labelled rows without stratification."""
    return splits.split_rows(_labelled(spark, data_dir), seed=seed, test_size=test_size, stratify=False)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerics of labelled rows centred and scaled by population deviation."""
    rows = _labelled(spark, data_dir)
    params = features.fit_standardizer(rows, TELECOM.numeric)
    return features.standardize(rows, params, keep=[TELECOM.key])


def _filled_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnkit.functions.columns import filled

    rows = _labelled(spark, data_dir)
    return rows.select(*filled(rows, TELECOM.feature_fills))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted one-hot layout: one slot per numeric, then per category."""
    return features.one_hot_layout(_filled_labelled(spark, data_dir))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of the 19 categorical features of labelled rows."""
    return features.ordinal_encode(_filled_labelled(spark, data_dir), TELECOM.categorical)


def design_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design vectors of the feature frame's rows."""
    return features.design_vectors(clean.feature_frame(subscribers(spark, data_dir)))


# Splits and fitted models are reused within one Spark application: several
# reports (leaderboard, calibration, bundle, importance) train the same model
# on the same split. The key holds the table's file listing, so changed data
# or a new session refits.
_SPLITS: dict = {}
_FITTED: dict = {}


def data_key(spark: SparkSession, data_dir: str, seed: int, test_size: float, max_rows: int | None = None) -> tuple:
    """What a split of the subscribers depends on."""
    return (spark.sparkContext.applicationId, listing(spark, table_path(data_dir, "subscribers")), int(seed),
            float(test_size), max_rows)


def split_feature_frame(spark: SparkSession, data_dir: str, seed: int = SEED, test_size: float = TEST_SIZE,
                        max_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of the feature frame under the stratified split.

    ``max_rows`` bounds the labelled rows that models are fitted on, chosen by
    the seed with class shares kept; by default all training rows are used.
    Test rows are never bounded. The split is stored once as Parquet, so models
    iterate over stored columns.
    """
    key = data_key(spark, data_dir, seed, test_size, max_rows)
    if key not in _SPLITS:
        path = f"{new_run_dir(spark, 'split')}/rows"
        frame = clean.feature_frame(subscribers(spark, data_dir))
        # A narrow stored copy keeps the split's plan small.
        frame = materialize(frame)
        splits.assign_split(frame, seed=seed, test_size=test_size).write.partitionBy("split").parquet(path)
        rows = spark.read.parquet(path)
        train = splits.bounded(rows.where(F.col("split") == "train").drop("split"), max_rows, seed=seed)
        _SPLITS[key] = (train.repartition(training_partitions(train.count())),
                        rows.where(F.col("split") == "test").drop("split"))
    return _SPLITS[key]


def fitted_model(spark: SparkSession, data_dir: str, name: str, seed: int = SEED, test_size: float = TEST_SIZE,
                 max_rows: int | None = None) -> PipelineModel:
    """The named model fitted on the split's training rows (fitted once per key)."""
    key = data_key(spark, data_dir, seed, test_size, max_rows) + (name,)
    if key not in _FITTED:
        train, _ = split_feature_frame(spark, data_dir, seed, test_size, max_rows)
        _FITTED[key] = models.fit_model(train, name)
    return _FITTED[key]


ROWS_PER_TRAINING_PARTITION = 20_000
#: From this many partitions on they hold more rows instead, up to MOST_ROWS_PER_PARTITION.
ENOUGH_TRAINING_PARTITIONS = 48
MOST_ROWS_PER_PARTITION = 500_000


def training_partitions(rows: int) -> int:
    """Partitions for a training frame: tree learners pay per task and pass, in time and in
    results sent to the driver, so small frames are trained in few partitions and large ones
    in no more than keep many cores busy and fit a task's memory."""
    few = min(-(-rows // ROWS_PER_TRAINING_PARTITION), ENOUGH_TRAINING_PARTITIONS)
    return max(1, few, -(-rows // MOST_ROWS_PER_PARTITION))


def model_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit one model on the training split and score the test rows."""
    _, test = split_feature_frame(spark, data_dir)
    return models.predict(fitted_model(spark, data_dir, name), test)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir, "logistic_regression")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir, "random_forest_notebook")


def random_forest_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir, "random_forest_balanced")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir, "gradient_boosting")


def boosting_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir, "newton_boosting")
