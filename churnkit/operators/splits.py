"""Seeded train/test splits and folds with exact quotas.

``randomSplit`` and ``sampleBy`` give approximate sizes that depend on the
partitioning. Here every row gets a digest of (seed, whole row), and a part is
a stretch of its class in digest order, so a split depends only on the seed
and the rows.

Rows are never ranked or shuffled for it: counts per digest prefix show in
which prefix each quota falls, the digests of that prefix alone show where,
and every row then finds its part by comparing its own digest with these few
boundaries. Only when a boundary runs through identical rows are those
collapsed into one row with a count and dealt out by number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import row_fingerprint

PREFIX_HEX_DIGITS = 4
EXPAND_CHUNK = 10_000


def _copies(rows: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Each row ``count_col`` times, numbered from 0 in ``__pos``; chunks of copies
    are spread over tasks, so no task emits a huge group."""
    last = ((F.col(count_col) - 1) / F.lit(chunk)).cast("long")
    spread = rows.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), last))).repartition("__chunk")
    size = F.least(F.lit(chunk), F.col(count_col) - F.col("__chunk") * chunk).cast("int")
    return spread.select(*rows.columns, "__chunk", F.posexplode(F.array_repeat(F.lit(0), size)).alias("__i", "__x")) \
        .withColumn("__pos", F.col("__chunk") * chunk + F.col("__i")).drop("__chunk", "__i", "__x", count_col)


def _first_reaching(counts: DataFrame, by: str, targets: list[tuple], within: str) -> list:
    """For each (class, cut, rows wanted), the value of ``by`` at which the running
    count reaches them: (class, cut, value, rows still wanted there, rows there)."""
    spark = counts.sparkSession
    kind = counts.schema["__s"].dataType.simpleString()
    wanted = spark.createDataFrame(targets, f"__s {kind}, cut int, {within} string, target bigint")
    before = Window.partitionBy("__s", within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    running = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return running.join(F.broadcast(wanted), ["__s", within]) \
        .where((F.col("before") < F.col("target")) & (F.col("target") <= F.col("before") + F.col("n"))) \
        .select("__s", "cut", by, (F.col("target") - F.col("before")).alias("rest"), "n").collect()


def _parts(df: DataFrame, label: str, seed: int, stratify: bool, cuts_of) -> DataFrame:
    """``df`` with ``__part``: how many cuts lie before the row in its class.

    ``cuts_of`` takes {class: rows} and gives {class: ascending row numbers}.
    """
    cols = list(df.columns)
    rows = df.withColumns({"__s": F.col(label) if stratify else F.lit(0), "__h": row_fingerprint(cols, seed)})
    rows = rows.withColumn("__p", F.substring("__h", 1, PREFIX_HEX_DIGITS))
    per_prefix = rows.groupBy("__s", "__p").agg(F.count(F.lit(1)).alias("n")).withColumn("__all", F.lit(""))
    sizes = {r["__s"]: r["n"] for r in per_prefix.groupBy("__s").agg(F.sum("n").alias("n")).collect()}
    cuts = cuts_of(sizes)
    inner = [(s, k, "", int(c)) for s, at in cuts.items() for k, c in enumerate(at) if 0 < c]
    prefixes = _first_reaching(per_prefix, "__p", inner, "__all") if inner else []
    found = []
    if prefixes:
        near = F.broadcast(df.sparkSession.createDataFrame(
            sorted({(r["__s"], r["__p"]) for r in prefixes}),
            f"__s {rows.schema['__s'].dataType.simpleString()}, __p string"))
        per_digest = rows.join(near, ["__s", "__p"], "left_semi").groupBy("__s", "__p", "__h") \
            .agg(F.count(F.lit(1)).alias("n"))
        found = _first_reaching(per_digest, "__h", [(r["__s"], r["cut"], r["__p"], r["rest"]) for r in prefixes], "__p")

    def passed(cut) -> Column:
        return ((F.col("__s") == F.lit(cut["__s"])) & (F.col("__h") > F.lit(cut["__h"]))).cast("int")

    # A cut at 0 lies before every row of its class.
    start = [(F.col("__s") == F.lit(s)).cast("int") for s, at in cuts.items() for c in at if c <= 0]
    rows = rows.withColumn("__part", sum([*start, *map(passed, found)], F.lit(0)))
    through = [c for c in found if c["rest"] < c["n"]]
    if through:
        same = F.lit(False)
        for c in through:
            same = same | ((F.col("__s") == F.lit(c["__s"])) & (F.col("__h") == F.lit(c["__h"])))
        counted = rows.where(same).groupBy(F.struct(*cols).alias("__row"), "__s", "__h", "__part") \
            .agg(F.count(F.lit(1)).alias("__n"))
        beyond = sum(((F.col("__s") == F.lit(c["__s"])) & (F.col("__h") == F.lit(c["__h"]))
                      & (F.col("__pos") >= F.lit(c["rest"]))).cast("int") for c in through)
        dealt = _copies(counted, "__n").select("__row.*", (F.col("__part") + beyond).alias("__part"))
        return rows.where(~same).select(*cols, "__part").unionByName(dealt)
    return rows.select(*cols, "__part")


def quotas(sizes: dict, test_size: float, positive=1) -> dict:
    """Test rows per class: ceil(test_size * n) in all, shared by largest remainder
    of ``test_size * rows``, ties to ``positive``."""
    exact = {s: test_size * n for s, n in sizes.items()}
    out = {s: math.floor(x) for s, x in exact.items()}
    left = math.ceil(test_size * sum(sizes.values())) - sum(out.values())
    order = sorted(sizes, key=lambda s: (out[s] - exact[s], s != positive, str(s)))
    for s in order[:left]:
        out[s] = min(out[s] + 1, sizes[s])
    return out


def assign_split(df: DataFrame, label: str = "label", seed: int = 42, test_size: float = 0.2,
                 stratify: bool = True, positive=1) -> DataFrame:
    """``df`` with a ``split`` column, 'test' for exactly ceil(test_size * n) rows.

    With ``stratify`` the quota is shared between label values by largest
    remainder. Membership depends only on ``seed`` and the row contents.
    """
    parts = _parts(df, label, seed, stratify, lambda sizes: {s: [q] for s, q in quotas(sizes, test_size, positive).items()})
    return parts.select(*df.columns, F.when(F.col("__part") == 0, "test").otherwise("train").alias("split"))


def assign_folds(df: DataFrame, k: int = 5, label: str = "label", seed: int = 42) -> DataFrame:
    """``df`` with ``fold`` in 0..k-1; every fold holds the same share of each
    class, within one row."""
    parts = _parts(df, label, seed, True, lambda sizes: {s: [-(-n * f // k) for f in range(1, k)] for s, n in sizes.items()})
    return parts.select(*df.columns, F.col("__part").cast("int").alias("fold"))


def bounded(df: DataFrame, max_rows: int | None, label: str = "label", seed: int = 42) -> DataFrame:
    """At most ``max_rows`` rows with unchanged class shares, chosen by the seed; None keeps all."""
    total = None if max_rows is None else df.count()
    if total is None or total <= max_rows:
        return df
    kept = assign_split(df, label, seed + 1, test_size=max_rows / total)
    return kept.where(F.col("split") == "test").drop("split")


def split_rows(df: DataFrame, key: str = "Customer_ID", label: str = "label", seed: int = 42,
               test_size: float = 0.2, stratify: bool = True) -> DataFrame:
    """(key, label, split) for every row of ``df``."""
    return assign_split(df, label, seed, test_size, stratify).select(key, label, "split")
