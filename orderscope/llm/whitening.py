"""Whitening embeddings: their leading principal components, each scaled to variance one.

Vectors are put on a grid of whole numbers first, so that counts, sums and distances are
exact, and equal vectors count once in the fit.  Every task reduces its centred rows to
a small triangle by QR, block after block, and triangles are merged the same way in a
tree.  The last one, as wide as a vector, has the singular values and directions of all
rows; squares, which would cost half the digits, are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.llm.bidiagonal import leading_vectors
from orderscope.llm.documents import stored

COMPONENTS = 16
GRID = 64
ORIGIN = 1_000_000
_LARGEST = 1 << 40
# Triangles are merged in so many groups, then in fewer.
_MERGES = (4096, 64, 1)


@dataclass
class Whitening:
    """``count`` distinct vectors with the whole-number ``sums``; the variance and direction of
    each component, largest first; the variance of all dimensions; and the largest difference
    between the covariance of the whitened vectors and the identity."""

    count: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.count for s in self.sums], np.int64)
        part = np.array([s % self.count / self.count for s in self.sums])
        return (grid - whole) - part

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, grid: np.ndarray) -> list[int]:
        """Squared distance from the mean, times the square of ``count``, exactly."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        part = np.array([s % self.count for s in self.sums], np.int64)
        away = grid - whole
        if not away.size or (int(np.abs(away).max()) + 1) ** 2 * self.count**2 * len(whole) >= 1 << 63:
            away, part = away.astype(object), part.astype(object)
        return ((away * self.count - part) ** 2).sum(axis=1).tolist()


def _on_grid(vectors: DataFrame, vector: str) -> Column:
    """Whole numbers for a vector's entries; null if one is null, infinite or not a number."""
    entries = vectors[vector].cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    bound = float(_LARGEST)
    grid = F.transform(entries, lambda c: F.floor(F.greatest(F.least(c * GRID, F.lit(bound)), F.lit(-bound))) + ORIGIN)
    return F.when(usable, grid)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Rows of ``size`` numbers; entries that a row lacks stand for 0, more are left out."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(len(column), size)
    out = np.full((len(column), size), ORIGIN, np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[place < size], place[place < size]] = values[place < size]
    return out


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _factor(fit: DataFrame, model: Whitening) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""
    size = len(model.sums)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, r = 0, np.zeros((0, size))
        for batch in batches:
            if batch.num_rows:
                part = batch.column(0)[0].as_py()
                r = _triangle(np.vstack([r, model.centred(_matrix(batch.column(1), size))]))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([r.tobytes()])], ["part", "r"])

    def merged(group: pa.Table) -> pa.Table:
        r = np.zeros((0, size))
        for data in group["r"]:
            r = _triangle(np.vstack([r, np.frombuffer(data.as_py()).reshape(-1, size)]))
        return pa.table({"part": group["part"][:1], "r": [r.tobytes()]})

    triangles = fit.select(F.spark_partition_id().alias("part"), "x").mapInArrow(reduced, "part int, r binary")
    for groups in _MERGES:
        triangles = triangles.withColumn("part", F.col("part") % groups).groupBy("part").applyInArrow(merged, "part int, r binary")
    return np.frombuffer(triangles.first()["r"]).reshape(-1, size)


def _added_up(fit: DataFrame, size: int, measure, kind: str) -> list:
    """Sum over all vectors of the numbers that ``measure`` gives for a block of them."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = measure(_matrix(batch.column(0), size))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    added = fit.select("x").mapInArrow(measured, f"at long, value {kind}").groupBy("at")
    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value"))
    return [r["total"] for r in added.agg(total.alias("total")).orderBy("at").collect()]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> Whitening | None:
    """The whitening of a table of vectors; None if it has no usable one.

    Vectors that are null or have an entry that is null or not finite are left out, and equal
    ones, after rounding down to 1/64, count once.  Shorter vectors are filled up with
    zeros.  Components without variance are left out.  What reaches the driver has the
    size of one vector or its square, whatever the number of vectors.
    """
    grid = vectors.select(_on_grid(vectors, vector).alias("x")).where("x is not null")
    fit = stored(grid.distinct(), "distinct_vectors")
    count, size, least = fit.agg(F.count("*"), F.max(F.size("x")), F.min(F.size("x"))).first()
    if not size:
        return None
    if least < size:
        filled = F.concat("x", F.array_repeat(F.lit(ORIGIN).cast("long"), F.lit(size) - F.size("x")))
        fit = stored(fit.select(filled.alias("x")).distinct(), "distinct_vectors")
        count = fit.count()
    sums = _added_up(fit, size, lambda grid: grid.sum(axis=0), "long")
    model = Whitening(count, [int(s) for s in sums], np.ones(0), np.zeros((size, 0)), 0.0, 0.0)
    r = _factor(fit, model)
    squares, directions = leading_vectors(np.vstack([r, np.zeros((size - len(r), size))]), components)
    # Either sign is a component; the largest entry is positive here.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    model = Whitening(count, model.sums, squares / count, directions, float((r**2).sum() / count), 0.0)
    if len(squares):

        def products(grid: np.ndarray) -> np.ndarray:
            white = model.whitened(grid)
            return (white.T @ white).ravel()

        covariance = np.reshape(_added_up(fit, size, products, "double"), (len(squares), -1)) / count
        model.identity_error = float(np.abs(covariance - np.eye(len(squares))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable vector: vec_id, whitened (one number for each component) and deviation, the
    squared distance from the mean on the grid times the square of the number of vectors fitted.

    Rows whose vector cannot be used, as in ``fit_whitening``, are left out; repeated rows stay.
    A deviation of more than 38 digits is null."""
    given = vectors.select(vectors[vec_id].alias("vec_id"), _on_grid(vectors, vector).alias("x")).where("x is not null")
    fields = T.StructType([given.schema["vec_id"]]).add("deviation", "decimal(38,0)").add("whitened", T.ArrayType(T.DoubleType()))
    if model is None:
        return vectors.sparkSession.createDataFrame([], fields)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _matrix(batch.column(1), len(model.sums))
            white = model.whitened(grid)
            cuts = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            far = pa.array([Decimal(d) if d < 10**38 else None for d in model.deviations(grid)], pa.decimal128(38, 0))
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), far, lists], ["vec_id", "deviation", "whitened"])

    return given.mapInArrow(projected, fields)
