"""Near-duplicate join on word shingles by chosen paths.

Texts are sets of five-word shingles. Each set follows paths of shingles that
are sampled by a hash of the path so far, so sets that share most shingles
meet on a common path. Paths with few sets are compared by brute force, fuller
ones are split by a further shingle, and sets that stay together to the last
level are compared in blocks. Independent runs are repeated until a pair at the
threshold is found with the target recall.

Sets that are equal form one class throughout, so copies cost no comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.arrow import map_texts, texts_by_id
from churnkit.llm.hashing import mix, stretch_hashes
from churnkit.session import new_run_dir

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.99
#: Shingles on a path before its sets are compared, at least and at most, and
#: how many sets a path of the least length may hold without being split.
SHORT, LONG, BUCKET = 2, 3, 64
#: Stands for a null doc_id where rows are looked up.
NO_ID = -(2 ** 63)
#: Sets compared with each other at once.
BLOCK = 512
#: Rounds in which components must settle; their number grows with the logarithm of the rows.
ROUNDS = 100


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Distinct 32-bit hashes of all runs of ``words`` lower-case words, ascending.

    A shorter text is one run of all its words; a text without words has none.
    """
    text = " ".join(text.lower().split())
    if not text:
        return np.zeros(0, "<u4")
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(text)]
    last = min(words, len(starts)) - 1
    hashes = stretch_hashes(text, starts[:len(starts) - last], ends[last:])
    return np.unique((hashes >> np.uint64(32)).astype("<u4"))


def runs_for(recall: float, levels: int = LONG) -> int:
    """Runs after which a pair at the threshold has met on an unsplit path."""
    met = 1.0
    for _ in range(levels):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def chosen_paths(tokens: np.ndarray, similarity: float, runs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A set's short paths, and its long ones after the place of the short path
    that each continues. From every path each shingle leads on with chance
    1 / (similarity * size), so similar sets share a way."""
    chance = min(1.0, 1 / (similarity * max(1, len(tokens))))
    limit = np.uint64(min(2 ** 64 - 1, int(chance * 2 ** 64)))
    before, tokens = mix(np.arange(1, runs + 1, dtype="u8")), mix(tokens.astype("u8"))
    at = np.zeros(0, "i8")
    for length in range(1, LONG + 1):
        drawn = tokens[None, :] * (before[:, None] | np.uint64(1))
        at, token = np.nonzero(drawn <= limit)
        before = mix(drawn[at, token] ^ before[at])
        if length == SHORT:
            short = before
    return short.astype("i8"), at.astype("i4"), before.astype("i8")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of every row of ``docs``.

    Rows are linked if their shingle sets have a Jaccard similarity of at least
    ``similarity``. class_id is the smallest doc_id reachable over links, and
    n_links counts a row's links, copies included. Texts without words, null
    ones too, are copies of each other. A row without links is a class of its
    own; repeated rows are linked copies. An empty table gives no rows.
    """
    return _classified(docs, similarity, recall).select("doc_id", "class_id", "n_links")


def first_of_each_class(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One whole row of ``docs`` for each class: that of the smallest doc_id.

    Rows without a doc_id stay only if their class has no other; of repeated
    rows one stays. All columns are kept as they are.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "mark")).alias("first")
    chosen = _classified(docs, similarity, recall).groupBy("root").agg(first) \
        .select(F.coalesce("first.doc_id", F.lit(NO_ID)).alias("id"), "first.mark")
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), _mark().alias("mark"), F.struct("*").alias("row"))
    once = Window.partitionBy("id", "mark").orderBy("id")
    return rows.join(chosen, ["id", "mark"]).withColumn("copy", F.row_number().over(once)) \
        .where("copy = 1").select("row.*")


def _mark():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _classified(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Every row's doc_id, text hash and class, with the class's root set."""
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "near-duplicates")
    runs = runs_for(recall)

    def route(texts: list[str]) -> dict[str, list]:
        sets = [shingles(t) for t in texts]
        short, back, long = zip(*(chosen_paths(t, similarity, runs) for t in sets))
        return {"copy": [xxhash.xxh3_128_digest(t.tobytes()) for t in sets],
                "short": pa.array(short, pa.list_(pa.int64())), "back": pa.array(back, pa.list_(pa.int32())),
                "long": pa.array(long, pa.list_(pa.int64()))}

    routed = _saved(map_texts(texts_by_id(docs, _mark().alias("mark")), route,
                              "copy binary, short array<bigint>, back array<int>, long array<bigint>",
                              keep=("doc_id", "mark")), f"{run_dir}/routed")
    row = F.struct("doc_id", "mark")
    copies = routed.groupBy("copy").agg(F.min(row).alias("row"), F.count(F.lit(1)).alias("n"))

    # Only sets that met another one are compared, one text for each.
    paths = _buckets(routed, run_dir).groupBy("copy").agg(F.collect_list(F.struct("path", "size")).alias("paths"))
    met = copies.join(paths, "copy").select("copy", "n", "paths", F.col("row.mark").alias("mark"),
                                            F.col("row.doc_id").alias("id"))
    texts = texts_by_id(docs, _mark().alias("mark"))
    texts = texts.join(met, (texts.mark == met.mark) & texts.doc_id.eqNullSafe(met.id)) \
        .select("copy", "n", "paths", "text")
    sets = _saved(map_texts(texts, lambda batch: {"tokens": [shingles(t).tobytes() for t in batch]},
                            "tokens binary", keep=("copy", "n", "paths")), f"{run_dir}/sets")
    on_paths = sets.select(F.explode("paths").alias("at"), "copy", "n", "tokens").select("at.*", "copy", "n", "tokens")
    found = _saved(_compared(on_paths, similarity), f"{run_dir}/found")
    edges = found.where("copy <> root").select("copy", "root").distinct()
    roots = _components(edges, run_dir)
    links = _links(found, roots, sets.drop("paths"), similarity)

    classes = copies.join(roots, "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    first = classes.groupBy("root").agg(F.min("row.doc_id").alias("class_id"))
    known = classes.join(first, "root").join(links, "copy", "left") \
        .select("copy", "root", "class_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return routed.select("doc_id", "mark", "copy").join(known, "copy")


def _saved(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to the shared folder and go on from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _buckets(routed: DataFrame, run_dir: str) -> DataFrame:
    """path, copy and size of every path to compare; equal member lists once."""
    steps = _saved(routed.select("copy", F.explode("short").alias("path")).distinct(), f"{run_dir}/short")
    sizes = _saved(_sizes(steps), f"{run_dir}/short-sizes")
    full = sizes.where(F.col("size") > BUCKET).select("path")
    onward = routed.select("copy", "short", F.explode(F.arrays_zip("back", "long")).alias("step")) \
        .select("copy", F.col("short")[F.col("step.back")].alias("path"), F.col("step.long").alias("long"))
    onward = _saved(onward.join(full, "path", "left_semi").select("copy", F.col("long").alias("path")).distinct(),
                    f"{run_dir}/long")
    found = [(steps, sizes.where(F.col("size") <= BUCKET)), (onward, _sizes(onward))]
    short, long = (
        members.join(compared.groupBy("size", "a", "b").agg(F.min("path").alias("path")).select("path", "size"), "path")
        for members, compared in found)
    return short.unionByName(long)


def _sizes(steps: DataFrame) -> DataFrame:
    """Paths with several sets, their number and a digest of their members."""
    return steps.groupBy("path").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("copy")).alias("a"),
        F.bit_xor(F.xxhash64("copy", F.lit(1))).alias("b")).where("size > 1")


def _links(found: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """copy and links: how many documents each linked set is linked to.

    Where a path held a whole component, its counts are complete; the members
    of other components are compared once more, all together.
    """
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    counted = found.groupBy("path", "copy").agg(F.sum("links").alias("links")).join(roots, "copy")
    whole = counted.groupBy("root", "path").agg(F.count(F.lit(1)).alias("size")).join(sizes, ["root", "size"]) \
        .groupBy("root").agg(F.min("path").alias("path"))
    apart = roots.join(sizes.join(whole, "root", "left_anti"), "root") \
        .select(F.xxhash64("root").alias("path"), "size", "copy").join(sets, "copy")
    return counted.join(whole, ["root", "path"]).select("copy", "links").unionByName(
        _compared(apart, similarity).groupBy("copy").agg(F.sum("links").alias("links")))


def _compared(members: DataFrame, similarity: float) -> DataFrame:
    """For every linked member of a path: a set that it is linked with over
    links there, and how many documents it is linked to directly.

    ``members`` has path, its size, copy, n and tokens. Paths of more than BLOCK
    sets are compared in pairs of blocks, each a piece of work of its own.
    """
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("copy", F.lit(2)), parts).cast("int")
    dealt = members.select("path", "copy", "n", "tokens", own.alias("own"),
                           F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    rows = dealt.select("path", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                        "copy", "n", "tokens")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        key = None
        for batch in batches:
            out = []
            for at, *row in zip(zip(*(batch.column(c).to_pylist() for c in ("path", "low", "high"))),
                                *(batch.column(c).to_pylist() for c in ("copy", "own", "n", "tokens"))):
                if at != key:
                    out += _linked(key, held, similarity)
                    held, key = [], at
                if not held or held[-1][0] != row[0]:
                    held.append(row)
            yield _result(out)
        yield _result(_linked(key, held, similarity))

    return rows.repartition("path", "low", "high").sortWithinPartitions("path", "low", "high", "copy") \
        .mapInArrow(compare, "path bigint, copy binary, root binary, links bigint")


def _result(rows: list[tuple[int, bytes, bytes, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), (), ())
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["path", "copy", "root", "links"])


def _linked(key: tuple | None, held: list[tuple], similarity: float) -> list[tuple[int, bytes, bytes, int]]:
    """Compare all sets of a block, or of a pair of blocks those of one with the other's."""
    if len(held) < 2:
        return []
    copies, own, weights, tokens = zip(*held)
    sets = [np.frombuffer(t, "<u4") for t in tokens]
    links = similar(sets, similarity)
    own = np.array(own)
    if own.min() != own.max():
        links &= own[:, None] != own[None, :]
    counts = links @ np.array(weights, "i8")
    roots = np.arange(len(sets))
    while True:
        nearest = np.minimum(roots, np.where(links, roots[None, :], len(sets)).min(axis=1))
        if (nearest == roots).all():
            break
        roots = nearest
    linked = np.flatnonzero(counts).tolist()
    return [(key[0], copies[k], copies[roots[k]], int(counts[k])) for k in linked]


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which different sets reach the Jaccard similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets], "i8")
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    column = np.cumsum(np.r_[False, tokens[1:] != tokens[:-1]]) if len(tokens) else tokens
    shared = np.bincount(column.astype("i8")) > 1 if len(tokens) else np.zeros(0, bool)
    place = np.cumsum(shared) - 1
    kept = shared[column] if len(tokens) else np.zeros(0, bool)
    column, owner = place[column[kept]] if len(tokens) else column, owner[kept]
    common = np.zeros((len(sets), len(sets)), "f4")
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), "f4")
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    links = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    links &= common > 0
    np.fill_diagonal(links, False)
    return links


def _components(edges: DataFrame, run_dir: str) -> DataFrame:
    """copy and root of every linked set: the smallest one reachable.

    Each round ties a set's larger neighbours to its smallest one, and then the
    set and its smaller neighbours, until every component is a star. All rounds
    are joins and small aggregates, whatever the size of a component.
    """
    pairs = edges.select(F.greatest("copy", "root").alias("high"), F.least("copy", "root").alias("low")).distinct()
    for k in range(ROUNDS):
        both = pairs.union(pairs.select("low", "high")).toDF("node", "beside")
        least = both.groupBy("node").agg(F.least(F.min("beside"), F.first("node")).alias("least"))
        large = both.where("beside > node").join(least, "node").select(F.col("beside").alias("node"), "least") \
            .where("node <> least").distinct()
        least = large.groupBy("node").agg(F.min("least").alias("smallest"))
        small = large.join(least, "node")
        next_pairs = small.select("node", "smallest") \
            .union(small.select("least", "smallest").where("least <> smallest")).toDF("high", "low").distinct()
        next_pairs = _saved(next_pairs, f"{run_dir}/round-{k}")
        changed = next_pairs.join(pairs, ["high", "low"], "left_anti").limit(1).count() \
            or pairs.join(next_pairs, ["high", "low"], "left_anti").limit(1).count()
        pairs = next_pairs
        if not changed:
            break
    else:
        raise RuntimeError(f"classes of near-duplicates had not settled after {ROUNDS} rounds")
    return pairs.select(F.col("high").alias("copy"), F.col("low").alias("root")) \
        .union(pairs.select("low", "low").distinct())
