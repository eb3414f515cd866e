"""Feature preparation: class weights, scaling, encodings and design vectors.

Fitting reads one aggregate (means and population deviations) or the
distinct values of each categorical column; only those fitted parameters,
bounded by the number of features and categories, reach the driver. The
design pipeline is a ``pyspark.ml`` ``Pipeline`` so it saves, reloads and
runs on streams like any other MLlib model:

1. an ``SQLTransformer`` centring and scaling the numerics with the fitted
   mean and population deviation (MLlib's ``StandardScaler`` uses the sample
   deviation and does not centre by default);
2. ``StringIndexer`` in code-point order with unseen values kept in an extra
   last index, followed by ``OneHotEncoder(dropLast=True)``: one slot per
   fitted value, none dropped, and an unseen value sets no slot;
3. ``VectorAssembler``: numerics first, then the one-hot blocks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.spec import TELECOM, ChurnSpec


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weight ``n / (2 * rows_of_class)`` per label present."""
    total = df.agg(F.count("*")).scalar()
    per = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count("*").alias("rows"))
    return per.withColumn("weight", total.cast("double") / (F.lit(2.0) * F.col("rows")))


def with_class_weight(df: DataFrame, label: str = "label", weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight to every row (the class table has two rows)."""
    weights = class_weights(df, label).select(F.col("label").alias("__l"), F.col("weight").alias(weight_col))
    return df.join(F.broadcast(weights), F.col(label).cast("int") == F.col("__l")).drop("__l")


def fit_standardizer(df: DataFrame, columns) -> dict:
    """Mean and population deviation per column over non-NULL values (0 becomes 1)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = df.agg(*aggs).collect()[0]
    params = {}
    for c in columns:
        mean, std = row[f"{c}__m"], row[f"{c}__s"]
        params[c] = (mean, 1.0 if std is None or std == 0 else std)
    return params


def standardize(df: DataFrame, params: dict, keep=()) -> DataFrame:
    """``(x - mean) / deviation`` per fitted column; NULL stays NULL."""
    cols = [
        ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in params.items()
    ]
    return df.select(*keep, *cols)


def categorical_domains(df: DataFrame, columns) -> DataFrame:
    """(feature, value, position) of distinct non-NULL values, code-point order, 0-based."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns]
    distinct = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("value")
    return distinct.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def one_hot_layout(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Slots of the design matrix: numerics first, then one per fitted category.

    Computed on the cluster: distinct values per feature, their positions,
    and per-feature offsets from a 19-row running sum.
    """
    numeric = list(spec.numeric)
    cats = list(spec.categorical)
    order = F.create_map(*[x for i, c in enumerate(cats) for x in (F.lit(c), F.lit(i))])
    domains = categorical_domains(df, cats).withColumn("__fi", order[F.col("feature")])
    sizes = domains.groupBy("feature", "__fi").agg(F.count("*").alias("__k"))
    before = Window.orderBy("__fi").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("feature", F.coalesce(F.sum("__k").over(before), F.lit(0)).alias("__off"))
    cat_slots = domains.join(offsets, "feature").select(
        (F.lit(len(numeric)) + F.col("__off") + F.col("position")).cast("int").alias("slot"), "feature", "value"
    )
    num_slots = df.sparkSession.createDataFrame(
        [(i, c, None) for i, c in enumerate(numeric)], "slot int, feature string, value string"
    )
    return num_slots.unionByName(cat_slots)


def ordinal_encoder(df: DataFrame, columns) -> PipelineModel:
    """Codes 0..k-1 per column in code-point order of its distinct values."""
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}__idx" for c in columns],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return Pipeline(stages=[indexer]).fit(df)


def ordinal_encode(df: DataFrame, columns, key: str = "Customer_ID") -> DataFrame:
    """Fit and apply ordinal codes on ``df``; NULL stays NULL."""
    model = ordinal_encoder(df, columns)
    coded = model.transform(df)
    return coded.select(
        key,
        *[F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.col(f"{c}__idx")).cast("int").alias(c) for c in columns],
    )


def design_pipeline(df: DataFrame, spec: ChurnSpec = TELECOM, output: str = "features") -> Pipeline:
    """An unfitted design pipeline whose scaling constants are fitted on ``df``."""
    params = fit_standardizer(df, spec.numeric)
    scaled = ", ".join(
        f"(CAST(`{c}` AS DOUBLE) - {m!r}) / {s!r} AS `{c}__z`" for c, (m, s) in params.items()
    )
    scaler = SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__")
    cats = list(spec.categorical)
    indexer = StringIndexer(
        inputCols=cats,
        outputCols=[f"{c}__idx" for c in cats],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__oh" for c in cats], dropLast=True
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__z" for c in spec.numeric] + [f"{c}__oh" for c in cats], outputCol=output
    )
    return Pipeline(stages=[scaler, indexer, encoder, assembler])


def design_vectors(df: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Fit the design on ``df`` and return (key, features as array, label)."""
    from pyspark.ml.functions import vector_to_array

    model = design_pipeline(df, spec).fit(df)
    out = model.transform(df)
    return out.select(spec.key, vector_to_array("features").alias("features"), F.col("label").cast("int").alias("label"))
