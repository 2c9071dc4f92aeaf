"""Order buckets: contiguous ranges of an ordering that hold similar row counts.

Keyed running aggregates must not put a hot key's rows into one task (one
sensor may send a third of all readings).  The ordering is therefore cut into
buckets by approximate quantiles; each ``(key, bucket)`` group is scanned on
its own and the buckets are chained afterwards.  Quantiles come from one
distributed sketch pass, and only the bucket boundaries (a bounded list) reach
the driver.  A row's bucket is found by binary search over the boundaries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import default_parallelism

BUCKETS_PER_PARTITION = 2
MAX_BUCKETS = 65536


def default_bucket_count(df: DataFrame) -> int:
    parts = default_parallelism(df.sparkSession)
    return max(1, min(MAX_BUCKETS, parts * BUCKETS_PER_PARTITION))


# Bounds already computed in this process, by input plan, order expression and
# bucket count.  Bounds only balance the work; any monotone cut gives the same
# results, so bounds from an earlier read of the same input are safe to reuse.
_BOUNDS: dict[tuple, list[float]] = {}


def _plan_key(df: DataFrame, order: Column, buckets: int) -> tuple | None:
    try:
        plan = df._jdf.queryExecution().analyzed().semanticHash()
    except Exception:
        return None
    return (df.sparkSession.sparkContext.applicationId, plan, str(order), buckets)


def quantile_bounds(df: DataFrame, order: Column, buckets: int) -> list[float]:
    """Sorted distinct cut points splitting ``order`` into ``buckets`` ranges."""
    if buckets <= 1:
        return []
    key = _plan_key(df, order, buckets)
    if key is not None and key in _BOUNDS:
        return _BOUNDS[key]
    bounds = _sketch_bounds(df, order, buckets)
    if key is not None:
        _BOUNDS[key] = bounds
    return bounds


def _sketch_bounds(df: DataFrame, order: Column, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    values = df.select(order.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    rel_error = min(0.01, 0.25 / buckets)
    bounds = values.approxQuantile("_x", probs, rel_error)
    return sorted(set(b for b in bounds if b is not None and math.isfinite(b)))


# Up to this many bounds a bucket is found by a balanced tree of comparisons,
# which compiles into the stage's generated code; beyond it, by the binary
# search of Spark ML's Bucketizer, so the plan stays small for any count.
TREE_LIMIT = 255


def bucket_of(order: Column, bounds: list[float]) -> Column:
    """Index of the range holding ``order``: the number of bounds <= it.

    Monotone in ``order``, so buckets keep the ordering's sequence.  A double
    cast that merges neighbouring values only puts them in one bucket.  Nulls
    land in bucket 0.  Meant for at most ``TREE_LIMIT`` bounds.
    """
    x = order.cast("double")

    def tree(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x < F.lit(float(bounds[mid])), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.coalesce(tree(0, len(bounds)), F.lit(0))


def with_order_bucket(df: DataFrame, order: Column, name: str, buckets: int | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """Add bucket column ``name`` for ``order``; the bounds come from one
    sketch pass over ``source`` (``df`` itself by default)."""
    n = default_bucket_count(df) if buckets is None else buckets
    bounds = quantile_bounds(df if source is None else source, order, n)
    if len(bounds) <= TREE_LIMIT:
        return df.withColumn(name, bucket_of(order, bounds))
    from pyspark.ml.feature import Bucketizer

    inf = float("inf")
    staged = df.withColumn("_bx", F.coalesce(order.cast("double"), F.lit(-inf)))
    cut = Bucketizer(splits=[-inf] + bounds + [inf], inputCol="_bx", outputCol=name, handleInvalid="keep")
    return cut.transform(staged).withColumn(name, F.col(name).cast("int")).drop("_bx")
