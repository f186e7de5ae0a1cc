"""Whiten embeddings: uncorrelated components of equal variance.

Mean and covariance are summed where the vectors lie. The covariance's eigenvectors are computed in
single precision and then corrected by the iteration of Ogita and Aishima, which needs only matrix
products in double precision and about doubles the correct digits with every step. Eigenvectors
whose eigenvalues lie too close together to be told apart that way are found by a small problem of
their own, inside the space they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import share_package

# Components with less than this share of the largest variance are noise of the arithmetic.
LEAST_SHARE = 1e-12

# Eigenvalues closer than this share of the largest are a cluster: rounding errors, divided by
# their distance, would spoil the correction.
NEAR = 1e-8


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a symmetric matrix in double precision,
    from approximate ``vectors``."""
    matrix, vectors = matrix.astype(np.float64), vectors.astype(np.float64)
    norm = np.linalg.norm(matrix, 2)
    last = np.inf
    for _ in range(steps):
        error = np.eye(len(matrix)) - vectors.T @ vectors
        image = vectors.T @ matrix @ vectors
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(error))
        limit = max(NEAR * norm, 2 * (np.linalg.norm(image - np.diag(values), 2)
                                      + norm * np.linalg.norm(error, 2)))
        # Eigenvalues in a row that are closer than the limit are a cluster.
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        error, image = error[np.ix_(order, order)], image[np.ix_(order, order)]
        cluster = np.concatenate([[0], np.cumsum(-np.diff(values) > limit)])
        same = cluster[:, None] == cluster
        gap = values - values[:, None]
        change = np.where(same, error / 2, (image + values * error) / np.where(same, 1, gap))
        vectors = vectors + vectors @ change
        for members in np.split(np.arange(len(values)), np.flatnonzero(np.diff(cluster)) + 1):
            if len(members) > 1:
                inside = vectors[:, members]
                centre = values[members].mean()
                part = inside.T @ (matrix @ inside - centre * inside)
                vectors[:, members] = inside @ np.linalg.eigh((part + part.T) / 2)[1][:, ::-1]
        size = np.abs(np.where(same, error, change)).max(initial=0)
        if size < 1e-15 or size >= last / 2 and size < NEAR:  # only rounding is left
            break
        last = size
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix."""
    scale = np.abs(matrix).max(initial=0) or 1.0  # single precision has a small range
    return refine_eigenvectors(matrix, np.linalg.eigh((matrix / scale).astype(np.float32))[1])


@dataclass
class Moments:
    """Number, sums and covariance (divisor: the number) of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


def _added(vectors: DataFrame, column: str, work, width: int) -> np.ndarray:
    """Sum an array of ``width`` numbers that ``work`` makes from each batch of vectors."""
    share_package(vectors.sparkSession)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            if len(batch):
                total += work(batch.column(0).flatten().to_numpy().astype(np.float64)
                              .reshape(len(batch), -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["i", "x"])

    rows = (vectors.select(F.col(column).cast("array<double>")).mapInArrow(part, "i long, x double")
            .groupBy("i").agg(F.sum("x").alias("x")).collect())
    total = np.zeros(width)
    for i, x in rows:
        total[i] = x
    return total


def moments(vectors: DataFrame, column: str = "vector") -> Moments | None:
    """The moments of all vectors, which have one length; None for an empty table.

    Two passes: vectors are centred before they are multiplied. Whole numbers are added exactly as
    long as their sums stay below 2^53."""
    first = vectors.select(F.size(column).alias("n")).first()
    if first is None:
        return None
    width = first.n
    total = _added(vectors, column, lambda x: np.append(x.sum(axis=0), len(x)), width + 1)
    count, sums = int(total[-1]), total[:-1]
    middle = np.rint(sums / count)
    rest = (sums - count * middle) / count

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - middle - rest
        return (centred.T @ centred).reshape(-1)

    squares = _added(vectors, column, products, width * width).reshape(width, width)
    return Moments(count, sums, (squares + squares.T) / (2 * count))


@dataclass
class Whitening:
    """How to whiten vectors: what to subtract, and one column per component to multiply with."""

    moments: Moments
    explained: np.ndarray
    projection: np.ndarray


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening | None:
    """Learn from all vectors the ``components`` directions of largest variance.

    Directions without variance are left out, so there can be fewer. None for an empty table."""
    found = moments(vectors, column)
    if found is None:
        return None
    values, directions = eigenvectors(found.covariance)
    kept = np.flatnonzero(values[:components] > LEAST_SHARE * max(values[0], 0))
    return Whitening(found, values[kept] / max(np.trace(found.covariance), np.finfo(float).tiny),
                     directions[:, kept] / np.sqrt(values[kept]))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened``, the components of each vector (a column of that name is replaced)."""
    middle = np.rint(model.moments.sums / model.moments.count)
    rest = (model.moments.sums - model.moments.count * middle) / model.moments.count

    @F.arrow_udf("array<double>")
    def components(batch: pa.Array) -> pa.Array:
        x = batch.flatten().to_numpy().reshape(len(batch), -1) - middle - rest
        found = x @ model.projection
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.reshape(-1)))

    kept = [c for c in vectors.columns if c.lower() != "whitened"]
    return vectors.select(*kept, components(F.col(column).cast("array<double>")).alias("whitened"))


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector holds finite numbers only and has the commonest length (of equally
    common ones, the largest)."""
    finite = vectors.where(F.size(column) > 0).where(~F.exists(
        column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    common = (finite.groupBy(F.size(column).alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    return finite.where(F.size(column) == (common.width if common else 0))
