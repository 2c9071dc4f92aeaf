"""Quality scores from random Fourier features of document statistics.

The features approximate a Gaussian kernel.  Ridge regression on them is
solved from normal equations that every partition sums on its own, and
isotonic regression on labelled rows kept out of that fit turns the raw
scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.doc_stats import RATIOS, document_stats, ratios_of, text_stats
from sensorflow.llm.text_scan import map_texts, stored

FEATURES = 256
KERNEL_WIDTH = 2.5
RIDGE = 1.0
FIT_PARTS = 8  # partitions of the fit; each sends one matrix to the driver
MAX_LABELLED = 500_000  # labelled rows that the fit uses at most, chosen by hash
CALIBRATION_SHARE = 5  # one labelled row in so many calibrates the scores


@dataclass
class KernelModel:
    """Weights of the features and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return fourier((x - self.mean) / self.scale)

    def score(self, x: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(x), self.share[0])
        return np.interp(self.project(x) @ self.weights, self.raw, self.share)


def fourier(x: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, and a constant."""
    rng = np.random.Generator(np.random.PCG64(11))
    directions = rng.normal(size=(x.shape[1], FEATURES)) / KERNEL_WIDTH
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(np.clip(x, -8, 8) @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing steps of y over x, as points to interpolate between."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # sum of y, rows, first x, last x
    for at, value in zip(x[order], y[order]):
        blocks.append([value, 1, at, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, rows, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + rows, blocks[-1][2], last]
    points = [(at, total / rows) for total, rows, first, last in blocks for at in ((first, last) if last > first else (first,))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def columns(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names]).astype(float)


def fit(labelled: DataFrame) -> KernelModel:
    """Fit on rows of ``RATIOS``, ``label`` (0 or 1) and ``calibrates`` (boolean)."""
    names = list(RATIOS)
    rows = labelled.where("label is not null")
    fits = rows.where("not calibrates")
    sums = fits.select(F.count("*"), F.avg("label"), *[F.avg(n) for n in names], *[F.stddev_pop(n) for n in names]).first()
    if not sums[0] or sums[1] in (0, 1):
        return KernelModel(np.zeros(len(names)), np.ones(len(names)), np.zeros(0), np.zeros(1), np.array([0.5 if sums[1] is None else float(sums[1])]))
    d = len(names)
    mean, scale = np.array(sums[2 : 2 + d], float), np.array(sums[2 + d :], float)
    model = KernelModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(0), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.project(columns(batch, names))
            total += z.T @ np.column_stack([z, columns(batch, ["label"])])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = fits.select("label", *names).coalesce(FIT_PARTS).mapInArrow(equations, "sums binary").collect()
    total = sum(np.frombuffer(p.sums).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.project(columns(batch, names)) @ model.weights), batch.column("label").cast(pa.float64())], ["raw", "label"])

    held = rows.where("calibrates").select("label", *names).mapInArrow(raw_scores, "raw double, label double")
    # Whole thousandths keep the points few; each carries its share and rows.
    steps = held.groupBy(F.round("raw", 3).alias("raw")).agg(F.avg("label").alias("share"), F.count("*").alias("n")).toPandas()
    if len(steps):
        n = steps["n"].to_numpy()
        model.raw, model.share = isotonic(np.repeat(steps["raw"].to_numpy(), n), np.repeat(steps["share"].to_numpy(), n))
    else:
        model.raw, model.share = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, trains: str = "true", id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality", max_labelled: int = MAX_LABELLED,
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row of ``doc_id`` and ``score`` for each document: the likelihood of label 1.

    ``labels`` holds ``id_col`` and ``label_col``; rows that fulfil the SQL
    condition ``trains`` over ``doc_id`` teach the model, at most
    ``max_labelled`` of them, chosen by a hash of the id.  Labels other than 0
    and 1 and repeated ids with different labels are left out.  Empty and null
    texts get a score like any other.  Without labels of both kinds every score
    is the share of label 1, or 0.5 if there are none.  Repeated documents get
    the same score.  With ``carry`` each row keeps a struct ``row`` of those
    columns of its document, for which the texts are read a second time.
    """
    ratios = [F.expr(e).alias(name) for name, e in RATIOS.items()]
    stats = stored(document_stats(docs, id_col, text_col).select("doc_id", *ratios), "quality-stats")
    marks = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
             .where(f"label in (0, 1) and doc_id is not null and ({trains})")
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
             .where("label = most").drop("most"))
    n = marks.count()
    if n > max_labelled:
        marks = marks.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * max_labelled / n))
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    model = fit(stored(stats.join(marks, "doc_id").withColumn("calibrates", calibrates), "quality-labelled"))
    names = list(RATIOS)

    if carry:
        def score_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
            return {"score": model.score(np.column_stack(list(ratios_of(text_stats(texts)).values())))}

        return map_texts(docs, score_texts, "score double", id_col, text_col, carry)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(columns(batch, names)))], ["doc_id", "score"])

    return stats.mapInArrow(score, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")
