"""The six classifiers, fitted on design vectors.

Each model is the design pipeline followed by one estimator, so the
fitted result is a single ``PipelineModel``: it saves, reloads and scores
tables and, but for the notebook forest, streams. Class weights are a ``weightCol`` joined from a two-row
class table. Settings mirror the published model zoo:

- logistic regression, balanced weights, L2 with C = 1 (``regParam = 1/n``
  with weights summing to n, on already-standardised features);
- a depth-6 tree with balanced weights;
- the notebook forest (``deep_forest``): 100 unweighted trees, square-root
  feature sampling, trees grown until their leaves are pure;
- a forest of 400 trees, each with balanced weights in its own bootstrap
  sample (``forest``);
- gradient boosting: 100 trees of depth 3, learning rate 0.1;
- second-order boosting (``boosting``): 400 trees of depth 5, learning rate 0.05,
  90% of rows and of features per tree.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.boosting import NewtonBoosting
from churnkit.operators.deep_forest import DeepForest
from churnkit.operators.features import design_pipeline, with_class_weight
from churnkit.operators.forest import BalancedForest
from churnkit.spec import TELECOM, ChurnSpec

SEED = 42

MODEL_NAMES = (
    "logistic_regression",
    "decision_tree",
    "random_forest_notebook",
    "random_forest_balanced",
    "gradient_boosting",
    "newton_boosting",
)


@dataclass(frozen=True, order=True)
class BoostingSettings:
    """Settings of gradient boosting; the defaults are the published ones."""

    depth: int = 3
    learning_rate: float = 0.1
    trees: int = 100

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in asdict(self).items())


def boosted_trees(settings: BoostingSettings) -> GBTClassifier:
    return GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, stepSize=settings.learning_rate, seed=SEED,
                         checkpointInterval=10, featuresCol="features", labelCol="label", maxMemoryInMB=1024, cacheNodeIds=True)


@dataclass(frozen=True)
class ModelSpec:
    name: str
    weighted: bool

    def estimator(self, n_rows: int):
        common = dict(featuresCol="features", labelCol="label")
        trees = dict(maxMemoryInMB=1024, cacheNodeIds=True)
        w = dict(weightCol="weight") if self.weighted else {}
        if self.name == "logistic_regression":
            return LogisticRegression(maxIter=2000, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0,
                                      standardization=False, tol=1e-6, **common, **w)
        if self.name == "decision_tree":
            return DecisionTreeClassifier(maxDepth=6, seed=SEED, **common, **trees, **w)
        if self.name == "random_forest_notebook":
            return DeepForest(trees=100, seed=SEED, **common)
        if self.name == "random_forest_balanced":
            return BalancedForest(trees=400, seed=SEED, **common)
        if self.name == "gradient_boosting":
            return boosted_trees(BoostingSettings())
        if self.name == "newton_boosting":
            return NewtonBoosting(trees=400, maxDepth=5, stepSize=0.05, rowShare=0.9, featureShare=0.9, seed=SEED, **common)
        raise ValueError(f"unknown model {self.name!r}")


MODELS = {
    "logistic_regression": ModelSpec("logistic_regression", True),
    "decision_tree": ModelSpec("decision_tree", True),
    "random_forest_notebook": ModelSpec("random_forest_notebook", False),
    "random_forest_balanced": ModelSpec("random_forest_balanced", False),
    "gradient_boosting": ModelSpec("gradient_boosting", False),
    "newton_boosting": ModelSpec("newton_boosting", False),
}


def fit_model(train: DataFrame, name: str, spec: ChurnSpec = TELECOM) -> PipelineModel:
    """Fit the design pipeline and one classifier on the training rows."""
    model = MODELS[name]
    rows = with_class_weight(train) if model.weighted else train
    return fit_estimator(rows, model.estimator(rows.count()), spec)


def fit_estimator(rows: DataFrame, estimator, spec: ChurnSpec = TELECOM) -> PipelineModel:
    """Fit the design pipeline and the given estimator."""
    return Pipeline(stages=[*design_pipeline(rows, spec).getStages(), estimator]).fit(rows)


def churn_probability(scored: DataFrame, column: str = "probability") -> F.Column:
    """P(churn) from MLlib's probability vector."""
    return vector_to_array(column)[1]


def predict(model: PipelineModel, rows: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """(key, label, churn_probability) of scored rows."""
    out = model.transform(rows)
    return out.select(spec.key, F.col("label").cast("int").alias("label"), churn_probability(out).alias("churn_probability"))
