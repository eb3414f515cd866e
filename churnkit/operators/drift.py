"""How far received requests have moved from the rows that scorers learnt from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.clean import labelled_rows
from churnkit.operators.scoring import PROBE_REF, utc_day, with_reasons
from churnkit.session import materialize
from churnkit.spec import TELECOM, ChurnSpec

#: A feature has drifted from this distance on, after the allowance for chance.
MATERIAL_DRIFT = 0.1
#: The distance that chance gives n requests once in a hundred times is this / sqrt(n).
CHANCE = 1.63
#: Parts in which a feature's values are put in order.
RANGES = 200


def _values(df: DataFrame, spec: ChurnSpec) -> Column:
    """The values that a row has as (feature, number, word), one of the last two filled."""
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    values = F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 (number(c) if c in spec.numeric else F.lit(None).cast("double")).alias("number"),
                 (F.lit(None) if c in spec.numeric else F.col(c)).cast("string").alias("word"))
        for c in spec.features if c in df.columns])
    return F.filter(values, lambda v: v["number"].isNotNull() | v["word"].isNotNull())


def _in_ranges(values: DataFrame) -> DataFrame:
    """Number the range of each value: a feature's numbers are cut at their quantiles, words dealt by hash."""
    cuts = values.where("number IS NOT NULL").groupBy("feature") \
        .agg(F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)]).alias("cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("number")))
    return values.join(cuts, "feature", "left") \
        .withColumn("range", F.when(F.col("number").isNull(), F.pmod(F.hash("word"), F.lit(RANGES))).otherwise(place)).drop("cuts")


def _running_sums(rows: DataFrame, group: list[str], count: str, upto: str, whole: str) -> DataFrame:
    """Add the sum of a count over each group, and that up to each value.

    Values are put in order within their range only; what lies in lower ranges is
    added from the ranges' sums, so no task holds all values of a feature.
    """
    keys = [*group, "range"]
    in_group = Window.partitionBy(*group)
    below = rows.groupBy(*keys).agg(F.sum(count).alias("here")).select(
        *keys, (F.sum("here").over(in_group.orderBy("range")) - F.col("here")).alias("below"), F.sum("here").over(in_group).alias(whole))
    summed = rows.withColumn(upto, F.sum(count).over(Window.partitionBy(*keys).orderBy("number", "word")))
    return summed.alias("v").join(below.alias("b"), [F.col(f"v.{c}").eqNullSafe(F.col(f"b.{c}")) for c in keys]) \
        .select("v.*", "below", whole).withColumn(upto, F.col(upto) + F.col("below")).drop("below")


def model_drift(requests: DataFrame, subscribers: DataFrame, spec: ChurnSpec = TELECOM) -> DataFrame:
    """Distance of each feature's values from the training rows', per day and channel.

    Numeric features: the largest gap between the two cumulative shares; others:
    half the summed gaps between the shares of values. Values are taken as sent,
    of valid requests, replays once. Both sides are counted per distinct value
    first, and only these counts are joined and summed up in order.
    ``needs_retraining`` is set where the distance exceeds MATERIAL_DRIFT by more
    than chance gives that many requests.
    """
    feature_value = ["feature", "number", "word"]
    group = ["day", "channel", "feature"]

    sent = requests.distinct().withColumn("sent", _values(requests, spec))
    probe = F.coalesce(F.col("customer_ref") == PROBE_REF, F.lit(False))
    # Validity is counted, not filtered: a filter over all the defaulted columns
    # makes the optimizer's constraint inference explode.
    # The counts are stored, as two steps need them.
    received = materialize(with_reasons(sent).select(
        utc_day("received_at").alias("day"), F.when(probe, "probe").otherwise(F.col("channel")).alias("channel"),
        (F.size("reasons") == 0).alias("valid"), F.inline("sent")) \
        .groupBy("day", "channel", *feature_value).agg(F.count_if("valid").alias("n"))).where("n > 0")
    trained = labelled_rows(subscribers, spec).select(F.inline(_values(subscribers, spec))) \
        .groupBy(*feature_value).agg(F.count(F.lit(1)).alias("trained"))

    # Training counts at and below every value that either side holds.
    values = trained.unionByName(received.select(*feature_value, F.lit(0).cast("long").alias("trained"))) \
        .groupBy(*feature_value).agg(F.sum("trained").alias("trained"))
    # The ranges are stored, as approximate quantiles can differ when they are computed again.
    known = _running_sums(materialize(_in_ranges(materialize(values))), ["feature"], "trained", "trained_upto", "trained_all")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("number", "word")]
    both = received.alias("r").join(known.alias("k"), [F.col("r.feature") == F.col("k.feature"), *same]) \
        .select("r.*", "range", "trained", "trained_upto", "trained_all")
    both = _running_sums(both, group, "n", "upto", "requests")

    def gap(here: Column, there: Column) -> Column:
        return F.abs(here / F.col("requests") - F.try_divide(there, F.col("trained_all")))

    at, below = (gap(F.col("upto") - a, F.col("trained_upto") - b)
                 for a, b in ((F.lit(0), F.lit(0)), (F.col("n"), F.col("trained"))))
    unseen = 1 - F.sum(F.try_divide("trained", "trained_all"))
    drift = F.when(F.col("feature").isin(*spec.numeric), F.max(F.greatest(at, below))) \
        .otherwise((F.sum(gap(F.col("n"), F.col("trained"))) + unseen) / 2)
    allowed = MATERIAL_DRIFT + CHANCE / F.sqrt("requests")
    return both.groupBy(*group).agg(F.first("requests").alias("requests"), drift.alias("drift")) \
        .withColumn("drift", F.when(F.col("drift").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), "drift")))) \
        .withColumn("needs_retraining", F.coalesce(F.col("drift") > allowed, F.lit(False)))
