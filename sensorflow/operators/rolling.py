"""Rolling (per-row) keyed aggregates and retract changelogs.

Every operator emits one row per input row with the aggregate over the key's
rows so far in arrival order.  All are built on :func:`..scan.running`, which
keeps a hot key spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Running, running


def running_count(df: DataFrame, keys: list[str], order: list[str], name: str = "running_count",
                  buckets: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... per key in order."""
    return running(df, keys, order, [Running(name, "sum", F.lit(1).cast("bigint"))], buckets=buckets)


def rolling_min(df: DataFrame, keys: list[str], order: list[str], value: str = "temp",
                name: str = "min_temp", buckets: int | None = None) -> DataFrame:
    """Lowest value so far per key."""
    return running(df, keys, order, [Running(name, "min", F.col(value))], buckets=buckets)


def rolling_max_by(df: DataFrame, keys: list[str], order_col: str, value: str, carry: list[str],
                   prefix: str = "best_", buckets: int | None = None) -> DataFrame:
    """The whole row with the highest value so far per key; on equal values
    the earliest row (smallest ``order_col``) wins.

    Adds ``<prefix><order_col>``, ``<prefix><value>`` and ``<prefix><c>`` for
    every column in ``carry``.
    """
    best = F.struct(F.col(value).alias("v"), (-F.col(order_col)).alias("o"),
                    *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    out = running(df, keys, [order_col], [Running("_best", "max", best)], buckets=buckets)
    cols = {f"{prefix}{order_col}": -F.col("_best.o"), f"{prefix}{value}": F.col("_best.v")}
    for i, c in enumerate(carry):
        cols[f"{prefix}{c}"] = F.col(f"_best.c{i}")
    return out.withColumns(cols).drop("_best")


def latest_and_max(df: DataFrame, keys: list[str], order: list[str], ts: str = "ts",
                   value: str = "temp", buckets: int | None = None) -> DataFrame:
    """Reducing state ``(latest ts, max value)`` after each row: the latest
    ts is the row's own, the max is the running maximum."""
    out = running(df, keys, order, [Running("max_temp", "max", F.col(value))], buckets=buckets)
    return out.withColumn("latest_ts", F.col(ts))


def count_changelog(df: DataFrame, keys: list[str], order: list[str], buckets: int | None = None) -> DataFrame:
    """Running count as a retract changelog.

    A key's first row emits ``(true, 1)``; the k-th emits ``(false, k - 1)``
    and then ``(true, k)``.
    """
    counted = running_count(df, keys, order, name="_k", buckets=buckets)
    changes = F.when(
        F.col("_k") > 1,
        F.array(F.struct(F.lit(False).alias("is_add"), (F.col("_k") - 1).alias("cnt")),
                F.struct(F.lit(True).alias("is_add"), F.col("_k").alias("cnt"))),
    ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"), F.col("_k").alias("cnt"))))
    return counted.withColumn("_c", F.explode(changes)).select(
        *[c for c in df.columns], "_c.is_add", "_c.cnt")


def cents(value: Column) -> Column:
    """A two-decimal double as an exact count of hundredths."""
    return F.round(value * 100).cast("bigint")


def half_up_mean(sum_cents: Column, n: Column) -> Column:
    """``floor(sum * 100 / n + 0.5) / 100`` with ``sum`` given exactly in
    hundredths: integer floor division, so ties always round up."""
    a = 2 * sum_cents + n
    b = 2 * n
    q = (a - F.pmod(a, b)) / b
    return F.when(n > 0, F.round(q).cast("bigint") / F.lit(100.0))


def avg_changelog(df: DataFrame, keys: list[str], order: list[str], value: str = "temp",
                  name: str = "avg_temp", buckets: int | None = None) -> DataFrame:
    """Running mean rounded half up to two decimals, as a retract changelog.

    The first result emits ``(true, v)``; a changed result emits
    ``(false, old)`` and ``(true, new)``; an unchanged one emits nothing.  The
    previous result comes from the running sums minus the current row, so no
    second ordering pass is needed.
    """
    c = cents(F.col(value))
    out = running(df, keys, order, [Running("_s", "sum", c), Running("_n", "sum", F.lit(1).cast("bigint"))],
                  buckets=buckets)
    cur = half_up_mean(F.col("_s"), F.col("_n"))
    prev = half_up_mean(F.col("_s") - c, F.col("_n") - 1)
    changes = (F.when(F.col("_n") == 1, F.array(F.struct(F.lit(True).alias("is_add"), cur.alias("v"))))
               .when(prev != cur, F.array(F.struct(F.lit(False).alias("is_add"), prev.alias("v")),
                                          F.struct(F.lit(True).alias("is_add"), cur.alias("v"))))
               .otherwise(F.array().cast("array<struct<is_add:boolean,v:double>>")))
    return out.withColumn("_c", F.explode(changes)).select(
        *[x for x in df.columns], "_c.is_add", F.col("_c.v").alias(name))


def rounded_mean(value: Column) -> Column:
    """Aggregate: the mean rounded half up to two decimals, accumulated as an
    exact sum of hundredths and a count (both combine map side)."""
    return half_up_mean(F.sum(cents(value)), F.count(value))


def group_rounded_avg(df: DataFrame, keys: list[str], value: str = "temp", name: str = "avg_temp") -> DataFrame:
    """Per key, the mean rounded half up to two decimals over exact cents."""
    return df.groupBy(*keys).agg(rounded_mean(F.col(value)).alias(name))
