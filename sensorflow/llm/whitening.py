"""Whitening of vectors: the components of largest variance, each scaled to variance 1.

Tasks centre their share of the different vectors exactly, in whole numbers, and
reduce it to a small triangle by QR, block by block.  Triangles are stacked and
reduced again until one is left; it has the singular values and right vectors
of all centred rows.  No matrix of products is built, so no digits are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.bidiagonal import right_singular
from sensorflow.llm.text_scan import stored

STACKED = 16  # triangles that are reduced to one in one task


class Centre(NamedTuple):
    """The mean of n vectors as a whole vector near it and what their sum lacks: mean = near + rest / n."""

    n: int
    near: np.ndarray
    rest: np.ndarray

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, a whole number."""
        return self.n * (vectors - self.near) - self.rest

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """The squared lengths of ``scaled``, of any size."""
        apart = vectors - self.near
        squares, across = (apart * apart).sum(axis=1).tolist(), (apart * self.rest).sum(axis=1).tolist()
        own = sum(r * r for r in self.rest.tolist())
        return [Decimal(self.n * self.n * s - 2 * self.n * c + own) for s, c in zip(squares, across)]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def centre(fitted: DataFrame, width: int) -> Centre | None:
    """The mean of all vectors; None without any."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, [0] * width
        for batch in batches:
            block = matrix(batch.column("vector"), width)
            n += len(block)
            sums = [s + x for s, x in zip(sums, block.sum(axis=0).tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([n] * (width + 1)), pa.array(range(width + 1)), pa.array([Decimal(s) for s in (*sums, 0)], pa.decimal128(28, 0))], ["n", "at", "total"])

    parts = fitted.mapInArrow(partial, "n long, at long, total decimal(28, 0)")
    total = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect()
    if not total or not total[0]["n"]:
        return None
    n, sums = total[0]["n"], [int(r["total"]) for r in total[:-1]]
    near = [round(s / n) for s in sums]
    return Centre(n, np.array(near, np.int64), np.array([s - n * x for s, x in zip(sums, near)], np.int64))


def triangle(fitted: DataFrame, mean: Centre) -> np.ndarray:
    """The triangle R of the QR factorisation of all centred vectors over the root of their number."""
    width = len(mean.near)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            centred = mean.scaled(matrix(batch.column("vector"), width)) / mean.n
            r = np.linalg.qr(np.vstack([r, centred]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([r.tobytes()])], ["part", "triangle"])

    def reduce_triangles(table: pa.Table) -> pa.Table:
        held = [np.frombuffer(t, float).reshape(-1, width) for t in table.column("triangle").to_pylist()]
        r = np.linalg.qr(np.vstack(held), mode="r")
        return pa.table({"part": table.column("group").slice(0, 1), "triangle": [r.tobytes()]})

    parts = stored(fitted.mapInArrow(reduce_rows, "part int, triangle binary"), "triangles")
    while parts.count() > 1:
        # Numbers of parts shrink with each step, so that each group has at most STACKED of them.
        grouped = parts.withColumn("group", F.floor(F.col("part") / STACKED).cast("int")).groupBy("group")
        parts = stored(grouped.applyInArrow(reduce_triangles, "part int, triangle binary"), "triangles")
    r = np.frombuffer(parts.first()["triangle"], float).reshape(-1, width)
    return np.vstack([r, np.zeros((width - len(r), width))]) / np.sqrt(mean.n)


def identity_error(fitted: DataFrame, mean: Centre, scale: np.ndarray) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    width, k = scale.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = (mean.scaled(matrix(batch.column("vector"), width)) / mean.n) @ scale
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    sums = fitted.mapInArrow(partial, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    found = np.array([r["total"] for r in sums]).reshape(k + 1, k) / mean.n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Whitened values of whole-number vectors (``ARRAY<BIGINT>``) along the components of largest variance.

    Means, variances and components are those of the different vectors, each
    counted once.  Returns a row for each vector and component: ``vec_id``,
    ``component`` from 1, ``n`` (different vectors), ``deviation`` (the squared
    distance from the mean times n squared, exact), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error``.

    Rows whose vector is null or has a null entry take no part, nor do those
    of another length than the most common one (of equally common lengths, the
    greatest).  Repeated rows are returned each.  Directions without variance
    are no components; where all vectors are equal, the result is empty.
    Only sums and triangles of the vectors' length reach the driver.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    fitted = stored(rows.select("vector").distinct(), "vectors")
    common = fitted.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    fitted = fitted.where(F.size("vector") == width)
    mean = centre(fitted, width) if width else None
    values, directions, total = right_singular(triangle(fitted, mean), components) if mean else (np.zeros(0), None, 0.0)
    k = len(values)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    scale, explained = directions / values, values**2 / total
    error = identity_error(fitted, mean, scale)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = matrix(batch.column("vector"), width)
            m = len(block)
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, mean.n)),
                pa.array(mean.deviations(block), pa.decimal128(38, 0)).take(pa.array(each)), pa.array(((mean.scaled(block) / mean.n) @ scale).ravel()),
                pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("vector") == width).mapInArrow(project, schema)
