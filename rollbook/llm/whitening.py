"""Whitening of vectors: centred, rotated to their leading components and scaled to unit variance.

Vectors are first put on a grid (``floor(scale * entry)``), so that counts and sums are whole
numbers and come out the same however the rows are spread. The model is fitted on the distinct
grid vectors: a vector with thousands of copies counts once.

Spark sums the centred products; what reaches the driver is one matrix of the vectors' dimension,
whatever the number of rows. There a Householder transformation makes it tridiagonal, bisection
with Sturm counts finds its leading eigenvalues, and inverse iteration their eigenvectors. The
model is then sent to the tasks that project the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sinks.storage import fresh_folder

SCALE = 256
COMPONENTS = 4
_EPS = np.finfo(float).eps


# --- eigenvalues of a symmetric matrix -------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the orthogonal Q with ``matrix = Q T Q'`` (Householder)."""
    a = np.array(matrix, float)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def values_below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point (Sturm count)."""
    smallest = np.finfo(float).tiny / _EPS
    pivot = diagonal[0] - points
    count = (pivot < 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        pivot = d - points - s * s / pivot
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, side: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, each found by bisection."""
    n = len(diagonal)
    reach = np.abs(np.r_[side, 0]) + np.abs(np.r_[0, side])
    low = np.full(min(most, n), (diagonal - reach).min())
    high = np.full(min(most, n), (diagonal + reach).max())
    rank = n - np.arange(len(low))  # this many eigenvalues lie at or below the wanted one
    for _ in range(200):
        middle = (low + high) / 2
        above = values_below(diagonal, side, middle) >= rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)
        if np.all(high - low <= 2 * _EPS * np.maximum(np.abs(low), np.abs(high))):
            break
    return (low + high) / 2


def _solve_shifted(diagonal: np.ndarray, side: np.ndarray, value: float, right: np.ndarray, size: float) -> np.ndarray:
    """Solve ``(T - value) x = right`` by elimination with row exchanges."""
    n = len(diagonal)
    d, up, up2, x = diagonal - value, np.r_[side, 0.0], np.zeros(n), right.copy()
    low = side.copy()
    tiny = _EPS * size
    for k in range(n - 1):
        if abs(low[k]) > abs(d[k]):
            d[k], low[k] = low[k], d[k]
            up[k], d[k + 1] = d[k + 1], up[k]
            up2[k], up[k + 1] = up[k + 1], 0.0
            x[k], x[k + 1] = x[k + 1], x[k]
        d[k] = d[k] if abs(d[k]) > tiny else tiny
        factor = low[k] / d[k]
        d[k + 1] -= factor * up[k]
        up[k + 1] -= factor * up2[k]
        x[k + 1] -= factor * x[k]
    d[-1] = d[-1] if abs(d[-1]) > tiny else tiny
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - (up[k] * x[k + 1] if k + 1 < n else 0) - (up2[k] * x[k + 2] if k + 2 < n else 0)) / d[k]
        if abs(x[k]) > 1e200:
            x /= abs(x[k])
    return x


def leading_vectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) by inverse iteration.

    Eigenvalues closer than a thousandth of the matrix's norm form a cluster, whose vectors are
    made orthogonal to one another in every step.
    """
    size = max(np.abs(diagonal).max(initial=0), np.abs(side).max(initial=0), np.finfo(float).tiny)
    random, vectors, cluster = np.random.default_rng(0), [], 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            cluster = k
        # equal eigenvalues are moved apart a little, so that their systems differ
        shift = value - (k - cluster) * 4 * _EPS * size
        x = random.standard_normal(len(diagonal))
        for _ in range(6):
            x = _solve_shifted(diagonal, side, shift, x, size)
            x /= np.abs(x).max()
            for _ in range(2):
                for other in vectors[cluster:]:
                    x -= (x @ other) * other
            x /= np.linalg.norm(x)
        vectors.append(x)
    return np.array(vectors).reshape(len(values), len(diagonal)).T


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues above rounding, falling, and their unit eigenvectors (rows)."""
    if len(matrix) == 0:
        return np.zeros(0), np.zeros((0, 0))
    diagonal, side, q = tridiagonal(matrix)
    values = leading_values(diagonal, side, most)
    values = values[values > 8 * _EPS * len(matrix) * max(values[0], 0)]
    return values, (q @ leading_vectors(diagonal, side, values)).T


# --- the model --------------------------------------------------------------------------------

@dataclass(frozen=True)
class Whitening:
    """Distinct vectors, their sums, leading eigenvalues and vectors, and the whole variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors (rows)."""
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.values)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds null or non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def on_grid(vector: Column, scale: int = SCALE) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def _matrix(column: pa.Array, dimension: int, kind=float) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, dimension)


def _summed_products(rows: DataFrame, transform, dimension: int) -> np.ndarray:
    """Sum over all rows of ``transform(x)' transform(x)``; each task sends its own sum."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = transform(_matrix(batch.column("x"), dimension))
            total = total + y.T @ y
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             ["i", "j", "v"])

    found = rows.select("x").mapInArrow(products, "i int, j int, v double") \
        .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = int(found["j"].max()) + 1 if len(found) else 0
    out = np.zeros((size, size))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["v"]
    return out


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The model of the distinct grid vectors (column ``x``, one length), and how far the covariance
    of their whitened form is from the identity at most. ``None`` without vectors that differ.

    ``distinct`` is read three times, so callers pass a written table.
    """
    sums = distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c").alias("s")) \
        .orderBy("i").toPandas()["s"].to_numpy(np.int64)
    n, d = distinct.count(), len(sums)
    if n < 2 or d == 0:
        return None
    mean = sums / n
    covariance = _summed_products(distinct, lambda x: x - mean, d) / n
    values, vectors = leading_components(covariance, components)
    if len(values) == 0:
        return None
    model = Whitening(n, sums, values, vectors, float(np.trace(covariance)))
    check = _summed_products(distinct, model.project, d) / n
    return model, float(np.abs(check - np.eye(len(values))).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per usable vector and component.

    Columns: the id, ``component`` (from 1, by falling eigenvalue), ``n`` (distinct grid vectors),
    ``deviation`` (squared distance of the vector from the mean, times n squared, an exact
    decimal(38,0)), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (of the fit).

    Vectors that are null, empty or hold null or non-finite entries take no part, nor do vectors of
    another length than most have (of equally frequent lengths the greatest counts). Repeated rows
    are whitened each. Fewer components come back where the vectors vary in fewer directions, and
    none where all are equal or the table is empty. Other columns are ignored, whatever their names.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("v"))
    id_type = dict(source.dtypes)["id"]
    schema = f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, " \
             "explained double, identity_error double"
    source = source.where(usable(F.col("v")) & (F.size("v") > 0))
    length = source.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    on = source.where(F.size("v") == length["d"]).select("id", on_grid(F.col("v"), scale).alias("x"))
    folder = fresh_folder(spark, "grid-vectors")
    on.select("x").distinct().write.parquet(folder)
    fitted = fit_whitening(spark.read.parquet(folder), components)
    if fitted is None:
        return spark.createDataFrame([], schema)
    model, error = fitted
    d, kept = length["d"], len(model.values)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), d, np.int64)
            own = [sum(c * c for c in row) for row in x.tolist()]
            cross = [sum(c * s for c, s in zip(row, sums)) for row in x.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([str(model.n ** 2 * a - 2 * model.n * b + whole) for a, b in zip(own, cross)]),
                 pa.array(list(model.project(x)), pa.list_(pa.float64()))], ["id", "deviation", "w"])

    sums = model.sums.tolist()
    whole = sum(s * s for s in sums)
    shares = F.array(*[F.lit(float(e / model.variance)) for e in model.values])
    rows = on.mapInArrow(projected, f"id {id_type}, deviation string, w array<double>")
    return rows.select("id", "deviation", F.posexplode("w").alias("k", "whitened")).select(
        F.col("id").alias(id_col), (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.element_at(shares, F.col("k") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings' coordinates along their four leading components, at unit variance."""
    rows = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
