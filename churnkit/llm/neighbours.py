"""Nearest vectors by counting collisions on single projections.

Every vector is projected on random directions, and each direction keeps its
projections in one sorted array. A query opens a window around its own
projection in every array; a vector that falls into many windows is probably
near and gets its exact cosine. Virtual rehashing widens all windows together
until enough verified vectors lie within the radius that the windows stand for.
Vectors and queries meet in blocks, so memory stays bounded at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Directions, and the chance to miss a vector that lies within the radius.
DIRECTIONS, MISS = 24, 0.03
#: Radii tried in turn, as distances of unit vectors; a query that finds too few
#: vectors within the last one is compared with all.
RADII = (0.15, 0.3, 0.5, 0.7, 0.85, 1.0, 1.05, 1.1, 1.15, 1.2)
#: Vectors in a block of candidates and in a block of queries.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 2_048


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, units: np.ndarray, seed: int = 7) -> None:
        directions = np.random.default_rng(seed).standard_normal((DIRECTIONS, units.shape[1]))
        self.directions = directions
        projected = directions @ units.T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def collisions(self, query: np.ndarray, halves: np.ndarray) -> Iterator[np.ndarray]:
        """Every vector's number of windows around the query that hold it, for each
        half width in ascending order. A wider window only counts what it adds."""
        counts = np.zeros(self.order.shape[1], "i8")
        edges = np.r_[-halves[::-1], 0.0, 0.0, halves]
        ends = [np.searchsorted(line, c + edges) for line, c in zip(self.sorted, self.directions @ query)]
        for step in range(len(halves)):
            left, right = len(halves) - 1 - step, len(halves) + 1 + step
            added = [order[e[k]:e[k + 1]] for order, e in zip(self.order, ends) for k in (left, right)]
            counts += np.bincount(np.concatenate(added), minlength=len(counts))
            yield counts


def window_for(radius: float) -> tuple[float, int]:
    """Half width of the windows for a radius, and the collisions to ask for.

    The distance of two projections is normal with the vectors' distance as its
    deviation. At 1.5 deviations 87 % of the windows catch a vector on the
    radius; the threshold lets at most MISS of such vectors slip.
    """
    hit = math.erf(1.5 / math.sqrt(2))
    slipped, threshold = 0.0, 0
    while True:
        slipped += math.comb(DIRECTIONS, threshold) * hit ** threshold * (1 - hit) ** (DIRECTIONS - threshold)
        if slipped > MISS:
            return 1.5 * radius, threshold
        threshold += 1


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """(query's place, vector's place, cosine) of each query's k nearest in the block."""
    norms, query_norms = np.sqrt((vectors ** 2).sum(axis=1)), np.sqrt((queries ** 2).sum(axis=1))
    units = vectors / norms[:, None]
    index = CollisionIndex(units)
    halves, thresholds = zip(*map(window_for, RADII))
    out: list[tuple[int, int, float]] = []
    for q, (query, norm) in enumerate(zip(queries, query_norms)):
        unit = query / norm
        # Cosines of the vectors verified so far; the query's own row is none of them.
        cosines = np.full(len(ids), -np.inf)
        waiting = ids != query_ids[q]
        for radius, threshold, counts in zip(RADII, thresholds, index.collisions(unit, np.array(halves))):
            near = np.flatnonzero(waiting & (counts >= threshold))
            cosines[near] = units[near] @ unit
            waiting[near] = False
            if (2 - 2 * cosines <= radius * radius).sum() >= k:
                break
        else:
            near = np.flatnonzero(waiting)
            cosines[near] = units[near] @ unit
        # The last digits decide ties, so the best are scored again, each by the same sums.
        least = np.partition(cosines, -k)[-k] if len(ids) > k else -np.inf
        near = np.flatnonzero((cosines >= least - 1e-9) & (cosines > -np.inf))
        scores = (vectors[near] * query).sum(axis=1) / (norms[near] * norm)
        best = np.lexsort((ids[near], -scores))[:k]
        out += [(q, int(near[b]), float(scores[b])) for b in best]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` nearest vectors.

    Both tables have vec_id and embedding; score is the cosine in double
    precision, ties go to the smaller vec_id, and a query's own vec_id is no
    candidate. Rows without a vec_id and vectors that are null, zero or hold a
    null or non-finite component take no part. Vectors of another length are
    not compared. Repeated equal rows count once. With fewer than ``k``
    candidates all are returned; without any the query gives no rows.
    """
    known, asked = _usable(vectors), _usable(queries)
    n_known, n_asked = known.count(), asked.count()
    blocks, query_blocks = -(-n_known // BLOCK_VECTORS) or 1, -(-n_asked // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(own_blocks)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(wanted):
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        ids, query_ids = held["vec_id"].to_numpy("i8"), wanted["vec_id"].to_numpy("i8")
        found = search_block(ids, np.stack(held["embedding"]), query_ids, np.stack(wanted["embedding"]), k)
        q, v, score = (np.array(c) for c in zip(*found)) if found else (np.zeros(0, "i8"),) * 3
        return pd.DataFrame({"query_id": query_ids[q], "query": wanted["query"].to_numpy()[q], "vec_id": ids[v],
                             "score": score})

    keys = ["length", "block", "query_block"]
    held = dealt(known, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    wanted = dealt(asked.withColumn("query", F.xxhash64("embedding")), "query_block", query_blocks, "block", blocks)
    found = held.cogroup(wanted.groupBy(*keys)) \
        .applyInPandas(search, "query_id bigint, query bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _usable(rows: DataFrame) -> DataFrame:
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) \
        .where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)) \
        .distinct().withColumn("length", F.size("embedding"))
