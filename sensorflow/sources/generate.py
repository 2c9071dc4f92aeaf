"""Seeded random-walk readings, generated in parallel.

Each sensor starts at ``mean + spread * N(0, 1)`` and every step adds
``N(0, 1)``.  Normal values come from Box-Muller over two hashes of
``(seed, sensor, step)``, so a value does not depend on how the rows are
partitioned, and the walk is a running sum computed by the skew-safe scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.scan import Running, running


def _uniform(seed: int, salt: int, *cols: Column) -> Column:
    """A uniform value in (0, 1) from a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (h.cast("double") + F.lit(2.0 ** 63) + 0.5) / F.lit(2.0 ** 64)


def normal(seed: int, *cols: Column) -> Column:
    """A standard normal value keyed by ``cols`` (Box-Muller)."""
    u1, u2 = _uniform(seed, 1, *cols), _uniform(seed, 2, *cols)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def random_walk(spark: SparkSession, sensors: int = 10, steps: int = 100, seed: int = 0,
                start_ts: int = 0, interval_ms: int = 1000, mean: float = 60.0, spread: float = 20.0,
                prefix: str = "sensor_") -> DataFrame:
    """``(seq, sensor_id, ts, temp)`` for ``sensors`` walks of ``steps`` readings."""
    ids = spark.range(sensors * steps).select(
        (F.col("id") % sensors + 1).alias("n"), (F.floor(F.col("id") / sensors)).cast("bigint").alias("step"),
        F.col("id").alias("seq"))
    start = F.lit(mean) + F.lit(spread) * normal(seed, F.col("n"), F.lit(-1))
    inc = F.when(F.col("step") == 0, start).otherwise(normal(seed, F.col("n"), F.col("step")))
    walk = running(ids.withColumn("_inc", inc), ["n"], ["step"], [Running("temp", "sum", F.col("_inc"))])
    return walk.select("seq", F.concat(F.lit(prefix), F.col("n").cast("string")).alias("sensor_id"),
                       (F.lit(start_ts) + F.col("step") * interval_ms).alias("ts"), "temp")
