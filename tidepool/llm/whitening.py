"""Whitening of vectors: their main directions, each scaled to variance one.

The covariance matrix is summed up in Spark.  Its largest eigenvalues are cut into
intervals, and FEAST finds the eigenvectors of each: solves with the matrix shifted to
points on a circle around the interval, added up as an integral along the circle, keep of
a random block only what lies in the interval's directions, and a Rayleigh-Ritz step takes
the eigenvectors out of that.  The signs of the pivots of the shifted matrix (its inertia)
count how many there must be, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NODES, WEIGHTS = np.polynomial.legendre.leggauss(8)
MOST_AT_ONCE = 64  # eigenvalues in one interval
NARROW = 1e-9  # share of the largest eigenvalue below which an interval is not cut
EPSILON = np.finfo(float).eps


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: the positive pivots of the shifted matrix."""
    rest = matrix - bound * np.eye(len(matrix))
    least, above = EPSILON * np.abs(rest).max(initial=0), 0
    for i in range(len(rest)):
        pivot = rest[i, i] if abs(rest[i, i]) > least else -least or -1.0
        above += pivot > 0
        rest[i + 1:, i + 1:] -= np.outer(rest[i + 1:, i], rest[i, i + 1:] / pivot)
    return above


def intervals(matrix: np.ndarray, wanted: int) -> Iterator[tuple[float, float, int]]:
    """(low, high, eigenvalues in it), from the top down until ``wanted`` are covered."""
    top = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01
    waiting = [(-NARROW * top, top, count_above(matrix, -NARROW * top), 0)]
    while waiting and wanted > 0:
        low, high, above_low, above_high = waiting.pop()
        inside, middle = above_low - above_high, (low + high) / 2
        if inside > min(MOST_AT_ONCE, wanted) and high - low > NARROW * top:
            above = count_above(matrix, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
        elif inside:
            yield low, high, inside
            wanted -= inside


def interval_eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix between two bounds, falling, and their unit eigenvectors.

    The block searched grows until the residuals are at rounding level; as wide as the
    matrix, it finds them at once."""
    size, rng, identity = len(matrix), np.random.default_rng(0), np.eye(len(matrix))
    radius, scale = (high - low) / 2, np.abs(matrix).sum(axis=1).max()
    turns = np.exp(0.5j * np.pi * (1 - NODES))
    shifted = ((low + high) / 2 + radius * turns)[:, None, None] * identity - matrix
    block = rng.standard_normal((size, min(size, 2 * count + 8)))
    while True:
        solved = np.linalg.solve(shifted, np.broadcast_to(block, (len(NODES), *block.shape)).astype(complex))
        inside = np.einsum("n,nij->ij", WEIGHTS * turns * radius / 2, solved).real
        basis, _ = np.linalg.qr(inside)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        nearest = np.sort(np.argsort(np.abs(values - (low + high) / 2), kind="stable")[:count])[::-1]
        vectors = block[:, nearest]
        residual = np.linalg.norm(matrix @ vectors - vectors * values[nearest], axis=0).max()
        if residual <= 4 * size * EPSILON * scale or block.shape[1] == size:
            return values[nearest], vectors
        more = min(size - block.shape[1], max(count // 4, 1))
        block = np.hstack([block, rng.standard_normal((size, more))])


def eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors."""
    found = [interval_eigenpairs(matrix, *interval) for interval in intervals(matrix, min(wanted, len(matrix)))]
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    values, vectors = (np.concatenate(x, axis=-1)[..., :wanted] for x in zip(*found))
    return values, vectors


def covariance(vectors: DataFrame, vector: str) -> tuple[int, list, np.ndarray]:
    """Number of vectors, sums per dimension and covariance matrix (divisor: the number).

    Entries are centred before they are multiplied; sums of whole numbers are exact."""
    at = F.posexplode(vector).alias("at", "entry")
    sums = sorted(vectors.select(at).groupBy("at").agg(F.sum("entry"), F.count("*")).collect())
    if not sums:
        return 0, [], np.empty((0, 0))
    n, totals = sums[0][2], [total for _, total, _ in sums]
    mean = np.array([total / n for total in totals])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = batch[0].flatten().to_numpy().reshape(-1, len(mean)) - mean
            found += centred.T @ centred
        yield pa.record_batch({"at": np.arange(len(mean)), "entries": list(found)})

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": parts["at"][:1], "entries": [np.sum(parts["entries"].tolist(), axis=0)]})

    schema = "at long, entries array<double>"
    rows = vectors.select(vector).mapInArrow(products, schema).groupBy("at").applyInPandas(total, schema)
    matrix = np.array([row["entries"] for row in sorted(rows.collect())]) / n
    return n, totals, (matrix + matrix.T) / 2


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with ``sums`` per dimension; ``values`` and ``vectors`` of their main components."""
    n: int
    sums: list
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def whitened(self, vector: Column) -> Column:
        """The components of a vector, each with mean 0 and variance 1 over the vectors fitted."""
        mean = np.array([total / self.n for total in self.sums])
        scaled = self.vectors / np.sqrt(self.values)

        @F.pandas_udf("array<double>")
        def project(found: pd.Series) -> pd.Series:
            return pd.Series(list((np.stack(found.to_list()) - mean) @ scaled) if len(found) else [], dtype=object)

        return project(vector)


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers, and the commonest length (of equals, the longest)."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = vectors.where(F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    lengths = finite.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(vector) == (common["length"] if common else -1))


def fit_whitening(vectors: DataFrame, vector: str, components: int) -> Whitening:
    """Fit on all rows of ``vectors``, whose vectors are of one length and without nulls.

    There are fewer components than asked for where fewer directions have any variance."""
    n, sums, matrix = covariance(vectors, vector)
    values, found = eigenpairs(matrix, components)
    varied = values > 8 * len(matrix) * EPSILON * values.max(initial=0)
    return Whitening(n, sums, values[varied], found[:, varied], float(np.trace(matrix)))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 main components of every embedding, whitened over the whole table, one row each.

    Entries are first brought to whole numbers, in steps of 1/64.  ``deviation`` is a vector's
    squared distance from the mean times the squared number of vectors, null beyond 64 bits."""
    given = usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1000000)
    vectors = given.select("vec_id", steps.alias("steps"))
    fitted = fit_whitening(vectors, "steps", 32)
    whole = vectors.withColumn("whitened", fitted.whitened(F.col("steps")))
    _, _, spread = covariance(whole, "whitened")
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0))
    exact = "decimal(38,0)"
    sums = F.array(*[F.lit(s) for s in fitted.sums])
    off = F.zip_with("steps", sums, lambda x, s: (x * fitted.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast(exact), lambda total, d: (total + d * d).cast(exact))
    explained = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]).cast("array<double>")
    return whole.select("vec_id", deviation.try_cast("long").alias("deviation"),
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))
