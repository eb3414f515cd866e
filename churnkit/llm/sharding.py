"""Even shards that keep linked documents together.

Documents with equal texts are linked. Starting from an even deal, linked
documents move by balanced label propagation: in each round a group's members
move towards the shard that holds most of them, as far as that shard has room
or sends as many documents back. Documents without links then fill every shard
to its exact quota.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import new_run_dir

#: Rows that one task numbers at once.
ROWS_PER_BUCKET = 100_000


def running(rows: DataFrame, keys: list[str], order: list[str], name: str, buckets: int,
            weight: str | None = None) -> DataFrame:
    """Add the number (or summed ``weight``) of the rows before each one of its keys.

    Sums run in hash buckets whose offsets come from their totals, so no task
    holds all rows of a key. Buckets, then ``order``, give the order of rows.
    """
    weigh = F.col(weight) if weight else F.lit(1)
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(weigh).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.withColumn("_row", F.coalesce(F.sum(weigh).over(within), F.lit(0))) \
        .join(offsets, [*keys, "_bucket"]) \
        .withColumn(name, (F.col("_offset") + F.col("_row")).cast("long")) \
        .drop("_bucket", "_row", "_offset")


def assign_shards(docs: DataFrame, n_shards: int = 8, rounds: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    Row counts of shards differ by one at most. size is the text's UTF-8 bytes
    plus 1, slot numbers a shard's rows from 0. Groups of equal texts stay in
    one shard where it has room; a larger group spans several. A null text has
    size 1 and checksum 0 and counts as the empty text. Repeated rows count as
    rows of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "shards")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    _saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("link")),
           f"{run_dir}/rows")
    rows = spark.read.parquet(f"{run_dir}/rows")
    total = rows.count()
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    by = ["doc_id", "link"]

    # The first deal is even. A group's rows in one shard form a cohort, so a
    # group of any size is n_shards rows at most.
    deal = F.pmod(F.col("place"), F.lit(n_shards)).cast("int")
    cohorts = running(rows, [], by, "place", buckets).groupBy("link", deal.alias("shard")) \
        .agg(F.count(F.lit(1)).alias("n"))
    linked = cohorts.groupBy("link").agg(F.sum("n").alias("rows")).where("rows > 1").select("link")
    cohorts = _saved(cohorts.join(linked, "link", "left_semi"), f"{run_dir}/round-0")
    for k in range(1, rounds + 1):
        moves, allowed = _wanted_moves(cohorts, quota)
        if not any(allowed.values()):
            break
        cohorts = _saved(_move(cohorts, moves, allowed, buckets), f"{run_dir}/round-{k}")

    # Members take their group's cohorts in turn, the others the places left.
    linked = cohorts.select("link", F.lit(True).alias("linked")).distinct()
    rows = rows.join(linked, "link", "left")
    before = Window.partitionBy("link").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    spans = cohorts.withColumn("from", F.coalesce(F.sum("n").over(before), F.lit(0)))
    members = running(rows.where("linked"), ["link"], by, "place", buckets).join(spans, "link") \
        .where("place >= from AND place < from + n")
    held = _loads(cohorts)
    ends = [sum(quota[s] - held.get(s, 0) for s in range(k + 1)) for k in range(n_shards)]
    shard = F.coalesce(*[F.when(F.col("place") < end, s) for s, end in enumerate(ends)])
    others = running(rows.where("linked IS NULL"), [], by, "place", buckets).withColumn("shard", shard)
    columns = ["doc_id", "size", "text_crc32", "link", "shard"]
    settled = _saved(members.select(*columns).unionByName(others.select(*columns)), f"{run_dir}/settled")
    return running(settled, ["shard"], by, "slot", buckets).select("doc_id", "size", "text_crc32", "shard", "slot")


def _saved(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to the shared folder and go on from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _loads(cohorts: DataFrame) -> dict[int, int]:
    return {r.shard: r.n for r in cohorts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}


def _wanted_moves(cohorts: DataFrame, quota: list[int]) -> tuple[DataFrame, dict[tuple[int, int], int]]:
    """Cohorts that want to join their group's largest one with room around it, and
    how many rows may pass from shard to shard: the room there, and an exchange
    of equals. A group too large for that room only gathers its smaller cohorts."""
    held = _loads(cohorts)
    room = [q - held.get(s, 0) for s, q in enumerate(quota)]
    free = F.array(*[F.lit(r).cast("long") for r in room])[F.col("shard")]
    order = F.struct((free > 0).alias("free"), "n", F.xxhash64("link", "shard").alias("draw"))
    best = cohorts.groupBy("link").agg(
        F.max(F.struct(order.alias("order"), F.col("shard").alias("to"), free.alias("room"))).alias("best"),
        F.sum("n").alias("total"))
    fits = F.col("total") - F.col("best.order.n") <= F.col("best.room")
    moves = cohorts.join(best, "link").where((F.col("shard") != F.col("best.to")) & (
        fits | (F.col("n") <= F.col("best.order.n")))).select("link", "shard", "n", F.col("best.to").alias("to"))
    flow = {(r.shard, r.to): r.n for r in moves.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
    allowed = {}
    for (a, b), n in sorted(flow.items()):
        allowed[a, b] = min(n, flow.get((b, a), 0))
        extra = min(n - allowed[a, b], room[b])
        allowed[a, b] += extra
        room[b] -= extra
    return moves, allowed


def _move(cohorts: DataFrame, moves: DataFrame, allowed: dict[tuple[int, int], int], buckets: int) -> DataFrame:
    """The cohorts after the moves that are allowed; the last one may move in part."""
    limits = cohorts.sparkSession.createDataFrame([(a, b, n) for (a, b), n in allowed.items()],
                                                  "shard int, to int, allowed bigint")
    ranked = running(moves, ["shard", "to"], ["link"], "before", buckets, weight="n") \
        .join(F.broadcast(limits), ["shard", "to"]) \
        .withColumn("leaving", F.least("n", F.greatest(F.col("allowed") - F.col("before"), F.lit(0)))) \
        .where("leaving > 0")
    changes = ranked.select("link", F.explode(F.array(
        F.struct("shard", (-F.col("leaving")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("leaving").alias("n"))
    )).alias("c")).select("link", "c.shard", "c.n")
    return cohorts.unionByName(changes).groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0")
