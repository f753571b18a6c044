"""Whitening of embeddings: principal components from a shifted Cholesky QR of the centred vectors.

The centred vectors are a tall matrix whose rows lie in many tasks. Each pass adds up a Gram
matrix, whose Cholesky factor makes the columns more nearly orthogonal by triangular solves.
A small shift keeps the factorisation possible for badly conditioned data. The product of the
factors is the R of a QR decomposition, and its singular values and vectors give the
components. Only matrices of the size of one vector times itself reach the driver.

Entries are taken as whole numbers, ``floor(1024 * c) + 100000``, so that sums and deviations
are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
PASSES = 3
#: Scaled entries from here on count as not finite; the sum of a batch of smaller ones is exact.
LIMIT = float(1 << 40)
#: Components with a smaller share of the largest variance are rounding noise.
NOISE = 1e-18
LONG = 1 << 63


class Whitening(NamedTuple):
    """Vectors fitted on, their exact sums, and unit components (columns) with their variances, largest first."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def projection(self, most: int) -> np.ndarray:
        """Matrix that turns a centred vector into at most ``most`` whitened coordinates."""
        return (self.components / np.sqrt(self.variances))[:, :most]


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and whole-number vectors of the usable vectors: ``size`` entries, all of them finite."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.flatnonzero(lengths == size)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE
    values = flat[(np.cumsum(lengths) - lengths)[rows][:, None] + np.arange(size)]
    finite = (np.abs(values) < LIMIT).all(axis=1)
    return rows[finite], np.floor(values[finite]).astype(np.int64) + OFFSET


def deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact; Python integers where 64 bits may not do."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    exact = np.int64 if largest < LONG else object
    return x.astype(exact) * n - np.array(sums, exact)


def _squares(off: np.ndarray) -> list[int | None]:
    """Sum of squares of each row, None where a long cannot hold it."""
    if off.shape[1] * int(np.abs(off).max(initial=0)) ** 2 < LONG:
        return (off * off).sum(axis=1).tolist()
    return [total if total < LONG else None for total in (off.astype(object) ** 2).sum(axis=1)]


def _added(vectors: DataFrame, size: int, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the square matrix that ``matrix`` gives for a batch of whole-number vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix(whole_vectors(batch.column(0), size)[1]) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch({"place": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    rows = vectors.mapInArrow(partial, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("v")).toArrow()
    flat = np.zeros(rows.num_rows)
    flat[rows.column("place").to_numpy()] = rows.column("v").to_numpy()
    return flat.reshape(int(np.sqrt(rows.num_rows)), -1)


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def fit_whitening(embeddings: DataFrame, column: str = "embedding") -> Whitening | None:
    """Components of all usable vectors, or None without any.

    A vector is left out if it is null or empty, has another length than most, or holds a null
    or non-finite entry. Directions in which the vectors do not vary give no component.
    """
    vectors = embeddings.select(column)
    size = vectors.where(F.size(column) > 0).agg(F.mode(F.size(column), True)).first()[0]
    if size is None:
        return None

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_vectors(batch.column(0), size)[1]
            yield pa.record_batch({"place": pa.array(range(size + 1)), "value": pa.array([*x.sum(axis=0).tolist(), len(x)])})

    exact = F.sum(F.col("value").cast("decimal(38,0)"))
    found = vectors.mapInArrow(add_up, "place bigint, value bigint").groupBy("place").agg(exact.alias("v")).collect()
    *sums, n = (int(r["v"]) for r in sorted(found, key=lambda r: r["place"]))
    if n == 0:
        return None
    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        def gram(x: np.ndarray, factors=tuple(factors)) -> np.ndarray:
            part = _solved(deviations(x, n, sums).astype(np.float64) / n, factors)
            return part.T @ part / n

        found = _added(vectors, size, gram)
        shift = max(np.trace(found), np.finfo(float).tiny * 1e40) * size * np.finfo(float).eps
        factors.append(np.linalg.cholesky(found + shift * np.eye(size)).T)
    combined = np.eye(size)
    for factor in factors:
        combined = factor @ combined
    _, deviation, components = np.linalg.svd(combined)
    variances = deviation ** 2
    real = variances > max(variances[0] * NOISE, 1e-9 / n)
    return Whitening(n, sums, components.T[:, real], variances[real], float(variances.sum()))


def whiten(embeddings: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding",
           most: int = 8) -> DataFrame:
    """``key``, the exact squared ``deviation`` (times n squared) and up to ``most`` ``whitened`` coordinates per usable vector.

    Repeated rows stay; the deviation is null where a long cannot hold it. Other columns are ignored.
    """
    narrow = embeddings.select(key, column)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if model else ():
            rows, x = whole_vectors(batch.column(1), len(model.sums))
            off = deviations(x, model.n, model.sums)
            white = off.astype(np.float64) / model.n @ model.projection(most)
            ends = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(_squares(off), pa.int64()),
                                   pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], [key, "deviation", "whitened"])

    return narrow.mapInArrow(project, f"{key} {narrow.schema[key].dataType.simpleString()}, deviation bigint, "
                                      "whitened array<double>")


def identity_error(embeddings: DataFrame, model: Whitening, column: str = "embedding", most: int = 8) -> float:
    """How far the covariance of the whitened vectors is from the identity at most, measured over all of them."""
    def moments(x: np.ndarray) -> np.ndarray:
        white = deviations(x, model.n, model.sums).astype(np.float64) / model.n @ model.projection(most)
        white = np.column_stack([white, np.ones(len(white))])
        return white.T @ white / model.n

    found = _added(embeddings.select(column), len(model.sums), moments)
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whitening_report(embeddings: DataFrame) -> DataFrame:
    """Every usable vector's whitened coordinates, a row for each, with the quality of the fit."""
    model = fit_whitening(embeddings)
    explained = model.variances[:8] / model.total_variance if model else []
    error = identity_error(embeddings, model) if model else 0.0
    rows = whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                       F.lit(error).alias("identity_error"))
