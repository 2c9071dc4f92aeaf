"""Keyed running aggregates that stay parallel under key skew.

``running(df, keys, order, specs)`` adds, for every row, an aggregate over the
rows of its key up to it (inclusive) or before it (exclusive), in ``order``.
A plain window partitioned by key would put every row of a hot key into one
task.  Instead:

1. the ordering is cut into buckets of similar size (:mod:`.buckets`);
2. a window over ``(key, bucket)`` computes the aggregate within the bucket;
3. a partial aggregate gives every ``(key, bucket)`` its total, and a window
   over these summary rows (one per bucket, a bounded count per key) gives
   the total of all earlier buckets;
4. the summary is joined back on ``(key, bucket)`` and the two parts combine.

The data is shuffled once, on ``(key, bucket)``; the summary is combined map
side before its shuffle, and the join keeps the data's partitioning (or
broadcasts the summary when adaptive execution measures it small).  The aggregate must be
associative: sums, counts, min, max (structs included, for arg-max) and the
previous row's value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.buckets import with_order_bucket

KINDS = ("sum", "min", "max", "prev")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``expr`` written to ``name``.

    ``sum``, ``min`` and ``max`` cover the rows up to and including the
    current one, or only earlier rows with ``inclusive=False``.  ``prev`` is
    the value of the previous row of the key (null for its first row).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "min": F.min, "max": F.max}[kind](c)


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running(df: DataFrame, keys: list[str], order: list[str], specs: list[Running],
            buckets: int | None = None, bucket_order: Column | None = None,
            bucket_source: DataFrame | None = None) -> DataFrame:
    """Add the running aggregates ``specs`` per ``keys`` in ``order``.

    ``order`` must be unique within a key.  ``bucket_order`` is the leading
    order expression used to cut buckets (the first order column by default);
    it must be non-decreasing along ``order``.  Bucket bounds are sketched on
    ``bucket_source`` when given (an upstream table with the same column),
    which avoids running an expensive ``df`` once more just for the sketch.
    """
    lead = bucket_order if bucket_order is not None else F.col(order[0])
    bcol = "_bkt"
    # The keys travel as a struct, which is never null: rows without a key are
    # a group like any other, in the join below too.
    base = with_order_bucket(df, lead, bcol, buckets, source=bucket_source).withColumn("_key", F.struct(*keys))
    part = ["_key", bcol]
    w_local = Window.partitionBy(*part).orderBy(*_as_cols(order))

    local = base.withColumn("_lrn", F.row_number().over(w_local))
    totals = []
    for i, s in enumerate(specs):
        frame_end = Window.currentRow if s.inclusive else -1
        if s.kind == "prev":
            local = local.withColumn(f"_l{i}", F.lag(s.expr).over(w_local))
            totals.append(F.max_by(s.expr, F.struct(*_as_cols(order))).alias(f"_t{i}"))
        else:
            local = local.withColumn(
                f"_l{i}", _agg(s.kind, s.expr).over(w_local.rowsBetween(Window.unboundedPreceding, frame_end)))
            totals.append(_agg(s.kind, s.expr).alias(f"_t{i}"))

    # Bucket totals: a partial (map-side) aggregate, so only one row per
    # (key, bucket) and map task crosses the network.
    summary = base.groupBy(*part).agg(*totals)
    w_prefix = Window.partitionBy("_key").orderBy(bcol)
    prefix_cols = []
    for i, s in enumerate(specs):
        if s.kind == "prev":
            pc = F.lag(f"_t{i}").over(w_prefix)
        else:
            pc = _agg(s.kind, F.col(f"_t{i}")).over(w_prefix.rowsBetween(Window.unboundedPreceding, -1))
        prefix_cols.append(pc.alias(f"_p{i}"))
    summary = summary.select(*part, *prefix_cols)

    out = local.join(summary, on=part)
    for i, s in enumerate(specs):
        lc, pc = F.col(f"_l{i}"), F.col(f"_p{i}")
        if s.kind == "sum":
            val = F.coalesce(lc, F.lit(0)) + F.coalesce(pc, F.lit(0))
        elif s.kind == "min":
            val = F.least(lc, pc)
        elif s.kind == "max":
            val = F.greatest(lc, pc)
        else:
            val = F.when(F.col("_lrn") > 1, lc).otherwise(pc)
        out = out.withColumn(s.name, val)
    drop = ["_key", bcol, "_lrn"] + [f"_l{i}" for i in range(len(specs))] + [f"_p{i}" for i in range(len(specs))]
    return out.drop(*drop)


def position(df: DataFrame, keys: list[str], order: list[str], name: str = "pos",
             buckets: int | None = None, bucket_order: Column | None = None) -> DataFrame:
    """1-based position of every row within its key in ``order``."""
    return running(df, keys, order, [Running(name, "sum", F.lit(1).cast("bigint"))],
                   buckets=buckets, bucket_order=bucket_order)


def trailing(df: DataFrame, keys: list[str], pos_col: str, rows: int,
             aggs: dict[str, tuple[str, Column]], block_rows: int = 1 << 20) -> DataFrame:
    """Aggregates over each row and up to ``rows - 1`` rows before it.

    ``pos_col`` holds consecutive 1-based positions per key (see
    :func:`position`).  Rows are grouped into blocks of ``block_rows``
    positions; the last ``rows - 1`` rows of a block are also sent to the next
    block as context, so every frame lies within one ``(key, block)`` group
    and no group exceeds ``block_rows + rows - 1`` rows.
    """
    if block_rows < rows:
        raise ValueError("block_rows must be at least the frame size")
    k0 = F.col(pos_col) - 1
    blk = F.floor(k0 / block_rows).cast("bigint")
    near_end = (k0 % block_rows) >= (block_rows - (rows - 1))
    shifts = F.when(near_end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    fanned = (df.withColumn("_shift", F.explode(shifts))
                .withColumn("_blk", blk + F.col("_shift")))
    w = (Window.partitionBy(*keys, "_blk").orderBy(pos_col)
         .rowsBetween(-(rows - 1), Window.currentRow))
    for name, (kind, expr) in aggs.items():
        fn = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "avg": F.avg, "list": F.collect_list}[kind]
        fanned = fanned.withColumn(name, fn(expr).over(w))
    return fanned.where(F.col("_shift") == 0).drop("_shift", "_blk")
