"""Whitened embeddings: uncorrelated components of variance one, the strongest first.

Spark adds up the covariance of all distinct vectors. Its eigenvectors are first
found in single precision, then corrected in extended precision by a few matrix
products (Ogita and Aishima), each of which doubles the number of right digits. Where
eigenvalues lie so close together that this can't tell them apart, the problem
is solved again inside their subspace, whose own small differences then count in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.session import new_run_folder

SCALE = 256
COMPONENTS = 4
MAX_STEPS = 12
# A correction squares the error; below this one, the next is beyond double precision.
SMALL_ERROR = 1e-15
# Directions with a smaller share of the variance than this hold rounding errors only.
MIN_SHARE = 1e-13
LARGEST_LONG = 2**63 - 1


class Whitening(NamedTuple):
    """``n`` fitted vectors with their ``sums``; ``vectors`` holds one eigenvector of their covariance in each column."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.n, 1)) @ self.vectors / np.sqrt(self.values)


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors.

    Returns the new ones, which pairs of eigenvalues it could not tell apart, and the error that it found.
    """
    missing, product = np.eye(len(matrix)) - vectors.T @ vectors, vectors.T @ (matrix @ vectors)
    missing, product = (missing + missing.T) / 2, (product + product.T) / 2
    values = np.diag(product) / (1 - np.diag(missing))
    error = float(np.sqrt(np.square(product - np.diag(np.diag(product))).sum())
                  + np.abs(values).max(initial=0) * np.sqrt(np.square(missing).sum()))
    close = np.abs(values[:, None] - values) <= 2 * error
    gap = np.where(close, 1, values - values[:, None])
    new = vectors + vectors @ np.where(close, missing / 2, (product + values * missing) / gap)
    np.fill_diagonal(close, False)
    return new, close, error


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Turn the eigenvectors of each run of close eigenvalues inside the space that they span."""
    vectors = vectors.copy()
    start = 0
    for stop in range(1, len(matrix) + 1):
        if stop == len(matrix) or not close[stop - 1, stop]:
            if stop - start > 1:
                own = vectors[:, start:stop]
                middle = np.mean(np.einsum("ij,ij->j", own, matrix @ own))
                small = own.T @ (matrix @ own - middle * own)
                size = np.abs(small).max() or 1
                vectors[:, start:stop] = own @ np.linalg.eigh(((small + small.T) / 2 / size).astype(np.float64))[1][:, ::-1]
            start = stop
    return vectors


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision."""
    size = np.abs(covariance).max(initial=0) or 1
    matrix = covariance.astype(np.longdouble) / size
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(MAX_STEPS):
        vectors, close, error = refine(matrix, vectors)
        if error < SMALL_ERROR:
            break
        if close.any():
            vectors = _solve_clusters(matrix, vectors, close)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt(np.square(vectors[:, order]).sum(axis=0))
    return (values[order] * size).astype(np.float64), vectors.astype(np.float64)


def whole_vectors(embedding: Column, width: int) -> Column:
    """Components scaled and rounded down to longs, filled up with zeros to ``width``."""
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(embedding))
    return F.concat(F.transform(embedding, lambda c: F.floor(SCALE * c.cast("double")).cast("long")), zeros)


def is_finite(embedding: Column) -> Column:
    """False for a null vector and for one with a null or non-finite component."""
    return F.coalesce(F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _add_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str, size: int) -> np.ndarray:
    """The sum of ``measure`` (``size`` numbers) over all batches of the vectors ``x``; only one sum reaches the driver."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(_matrix(b.column(0))) for b in batches if b.num_rows), np.zeros(size, np.int64 if kind == "long" else np.float64))
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total])})

    out = np.zeros(size, object if kind == "long" else np.float64)
    sums = rows.select("x").mapInArrow(parts, f"sums array<{kind}>").select(F.posexplode("sums"))
    for place, total in sums.groupBy("pos").agg(F.sum("col")).collect():
        out[place] = total
    return out


def fit_whitening(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """The ``components`` strongest directions of the vectors ``x``; fewer where they do not vary in so many."""
    n = distinct.count()
    sums = _add_up(distinct, lambda x: x.sum(axis=0), "long", width)
    mean = (sums / max(n, 1)).astype(np.float64)

    def scatter(x: np.ndarray) -> np.ndarray:
        return ((x - mean).T @ (x - mean)).ravel()

    covariance = _add_up(distinct, scatter, "double", width * width).reshape(width, width) / max(n, 1)
    covariance = (covariance + covariance.T) / 2
    values, vectors = eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = np.flatnonzero(values > MIN_SHARE * total)[:components]
    return Whitening(n, sums, values[kept], vectors[:, kept], total)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors ``x`` is from the identity, at most."""
    size = len(model.values)
    covariance = _add_up(distinct, lambda x: (model.project(x).T @ model.project(x)).ravel(), "double", size * size)
    return float(np.abs(covariance.reshape(size, size) / max(model.n, 1) - np.eye(size)).max(initial=0))


def _deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared distance from the mean, times ``n`` squared; null where a long can't hold it."""
    largest = model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums), default=0)
    exact = np.int64 if x.shape[1] * largest**2 <= LARGEST_LONG else object
    found = np.square(x.astype(exact) * model.n - model.sums.astype(exact)).sum(axis=1)
    return [v if v <= LARGEST_LONG else None for v in map(int, found)]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``: one row per vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Components are
    scaled by 256 and rounded down. Repeated vectors count once in the fit, and every row gets its values. Rows
    whose vector is null or holds a null or non-finite component are left out; a shorter vector counts as filled up with
    zeros. Directions without variance give no component, so equal vectors, a single one or none give no rows.
    """
    spark = vectors.sparkSession
    valid = vectors.select("vec_id", F.col("embedding").alias("e")).where(is_finite(F.col("embedding")))
    width = valid.agg(F.max(F.size("e"))).first()[0] or 0
    rows = valid.select("vec_id", whole_vectors(F.col("e"), width).alias("x"))
    folder = new_run_folder(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    model = fit_whitening(distinct, width, components)
    error, explained = identity_error(distinct, model), model.values / (model.total or 1)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(model.values):
                x, k = _matrix(batch.column("x")), len(model.values)
                at = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(at), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(at), model.n)), "deviation": pa.array(_deviation(x, model), pa.int64()).take(at),
                    "whitened": pa.array(model.project(x).ravel()), "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(at), error))})

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                  "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every row of ``embeddings``."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
