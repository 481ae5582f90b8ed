"""Nearest neighbours by cosine, found by counting collisions on random projections.

Vectors are scaled to length 1, so the nearest by cosine are the nearest by distance. Each
block of vectors keeps one sorted array per random projection. A query opens a window around
its own value in every array and counts how often each vector falls inside. Vectors that
collide in enough arrays are verified by their true cosine. If the nearest found are not
within the current radius, all windows grow with the radius (virtual rehashing) and only the
newly covered ends are counted.

The vectors lie in blocks of bounded size. A query first searches its own block. How far its
``k``-th nearest there is bounds the search of all other blocks: their windows stop growing at
that distance, so a block without near vectors verifies few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
#: Half the window's width in radii. A vector at the radius collides with probability 0.87.
REACH = 1.5
#: Collisions out of :data:`PROJECTIONS` from which a vector is verified.
THRESHOLD = 38
FIRST_RADIUS, GROWTH = 0.3, 1.4
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 256


class CollisionIndex:
    """Sorted projections of a block of vectors (rows of ``vectors``, none of them zero)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        values = (vectors / self.lengths[:, None]) @ self.axes
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)

    def _windows(self, centres: np.ndarray, reach: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Where each query's window starts and ends in each sorted array: (queries, arrays)."""
        low = [np.searchsorted(v, c - reach) for v, c in zip(self.values, centres.T)]
        high = [np.searchsorted(v, c + reach, "right") for v, c in zip(self.values, centres.T)]
        return np.stack(low, axis=1), np.stack(high, axis=1)

    def _verify(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] * query).sum(axis=1) / (self.lengths[rows] * np.sqrt((query * query).sum()))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
                limits: np.ndarray | float = np.inf) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of the ``k`` nearest others of each query that were found, nearest first.

        ``limits`` are the distances between unit vectors beyond which a query needs no neighbours.
        """
        centres = queries / np.sqrt((queries * queries).sum(axis=1))[:, None] @ self.axes
        limits = np.maximum(np.broadcast_to(limits, len(queries)), FIRST_RADIUS)
        counts = np.zeros((len(queries), len(self.ids)), dtype=np.uint8)
        cosines = np.full(counts.shape, -np.inf)
        waiting = self.ids[None, :] != query_ids[:, None]
        active, radius = np.arange(len(queries)), FIRST_RADIUS
        low = high = self._windows(centres, 0.0)[0]
        while len(active):
            radii = np.minimum(radius, limits)
            wider = self._windows(centres, radii * REACH)
            last, going = radius > 2, []  # no two unit vectors are further apart than 2
            for q in active:
                ends = [part for order, a, b, c, d in zip(self.order, wider[0][q], low[q], high[q], wider[1][q])
                        for part in (order[a:b], order[c:d])]
                counts[q] += np.bincount(np.concatenate(ends), minlength=len(self.ids)).astype(np.uint8)
                few = last and limits[q] > 2 and np.isfinite(cosines[q]).sum() < k
                found = np.flatnonzero(waiting[q] & ((counts[q] >= THRESHOLD) | few))
                waiting[q, found] = False
                cosines[q, found] = self._verify(queries[q], found)
                near = np.count_nonzero(cosines[q] >= 1 - radii[q] ** 2 / 2)
                if near < k and radius < limits[q] and not last and waiting[q].any():
                    going.append(q)
            active, (low, high) = np.array(going, dtype=np.intp), wider
            radius *= GROWTH
        for cosine in cosines:
            seen = np.flatnonzero(np.isfinite(cosine))
            if len(seen) > k:
                seen = seen[cosine[seen] >= np.partition(cosine[seen], -k)[-k]]
            seen = seen[np.lexsort((self.ids[seen], -cosine[seen]))[:k]]
            yield self.ids[seen], cosine[seen]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, one of them not 0."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. With fewer than ``k``
    candidates all are returned. Rows without id or direction take no part, and only vectors of
    the same dimension are compared. Rows that repeat an id count once. An empty table gives no
    rows. Other columns are ignored, whatever their names.
    """
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"),
                          queries.alias("asks")) \
        .where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("size", F.size("v")).dropDuplicates(["id"])
    total = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, asking = (max(1, math.ceil(n / block_rows)) for n in total)
    rows = rows.withColumn("home", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    def search(base: pd.DataFrame, ask: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        index = CollisionIndex(base["id"].to_numpy(), np.stack(base["v"].to_numpy()))
        for first in range(0, len(ask), QUERIES_AT_ONCE):
            part = ask.iloc[first:first + QUERIES_AT_ONCE]
            yield from index.nearest(part["id"].to_numpy(), np.stack(part["v"].to_numpy()), k, part["limit"].to_numpy())

    def at_home(group: pd.DataFrame) -> pd.DataFrame:
        ask = group[group["asks"]].assign(limit=np.inf)
        found = list(search(group, ask)) if len(ask) else []
        far = [math.sqrt(max(0.0, 2 - 2 * scores[-1])) if len(scores) == k else np.inf for _, scores in found]
        ids, scores = (pd.Series([f[part] for f in found], index=ask.index, dtype=object) for part in (0, 1))
        return ask.assign(limit=far, ids=ids, scores=scores)[["id", "v", "size", "home", "limit", "ids", "scores"]]

    def elsewhere(group: pd.DataFrame) -> pd.DataFrame:
        base, ask = group[group["limit"].isna()], group[group["limit"].notna()]
        known = ask[ask["ids"].notna()]
        ask = ask[ask["ids"].isna()]
        found = [*zip(known["id"], zip(known["ids"], known["scores"]))]
        if len(base) and len(ask):
            found += zip(ask["id"], search(base, ask))
        return pd.DataFrame([(query, i, score) for query, (ids, scores) in found for i, score in zip(ids, scores)],
                            columns=["query_id", "vec_id", "score"])

    asked = rows.groupBy("size", "home").applyInPandas(
        at_home, "id long, v array<double>, size int, home long, limit double, ids array<long>, scores array<double>")
    here = F.col("block") == F.col("home")
    asked = asked.withColumn("turn", F.pmod(F.xxhash64("id", F.lit("query")), F.lit(asking))) \
        .select("*", every(blocks).alias("block")) \
        .select("id", "v", "size", "block", "turn", "limit", *(F.when(here, F.col(c)).alias(c) for c in ("ids", "scores")))
    stored = rows.select("id", "v", "size", F.col("home").alias("block"), every(asking).alias("turn"))
    found = stored.unionByName(asked, allowMissingColumns=True).groupBy("size", "block", "turn") \
        .applyInPandas(elsewhere, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
