"""Readings compared with the recent past of their key: silences, gapless
series, and values far from the mean of a time range.

Rows are first combined by key and time, map side, so that later steps handle a
number of rows that time bounds, however many readings a hot key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.rolling import cents
from sensorflow.operators.scan import Running, running
from sensorflow.operators.windows import window_start

SERIES_ROWS = 1440  # windows of a series that are made together


def silences(df: DataFrame, keys: list[str], ts: str, timeout: int) -> DataFrame:
    """Times after which a key sends nothing for ``timeout`` or longer.

    Returns ``keys``, ``last_ts``, ``alert_ts`` (``last_ts + timeout``) and
    ``resumed_ts``, which is null for a key's last silence.  Two readings within
    one window of length ``timeout`` are closer than that, so only the first and
    last time of each window matter.
    """
    spans = df.groupBy(*keys, window_start(ts, timeout).alias("_w")).agg(F.min(ts).alias("_first"), F.max(ts).alias("last_ts"))
    resumed = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_w"))
    return (spans.withColumn("resumed_ts", resumed).where("resumed_ts IS NULL OR resumed_ts - last_ts >= " + str(timeout))
                 .select(*keys, "last_ts", (F.col("last_ts") + timeout).alias("alert_ts"), "resumed_ts"))


def gapless_series(df: DataFrame, keys: list[str], ts: str, order: str, value: str, size: int) -> DataFrame:
    """One row for every window from a key's first to its last.

    Returns ``keys``, ``window_start``, ``readings`` and the last ``value`` by
    ``ts``, then ``order``; a window without readings has 0 and the value of the
    window before.  Long gaps are filled in pieces of ``SERIES_ROWS`` windows, spread over
    tasks, so one far-off time doesn't burden a single one.
    """
    last = F.max_by(value, F.struct(ts, order))
    found = df.groupBy(*keys, window_start(ts, size).alias("_w")).agg(F.count("*").alias("_n"), last.alias(value))
    following = F.lead("_w").over(Window.partitionBy(*keys).orderBy("_w"))
    runs = found.withColumn("_end", F.coalesce(following - size, F.col("_w")))
    pieces = runs.withColumn("_from", F.explode(F.sequence("_w", "_end", F.lit(size * SERIES_ROWS).cast("long"))))
    pieces = pieces.repartition(*keys, "_from")
    upto = F.least("_end", F.col("_from") + size * (SERIES_ROWS - 1))
    filled = pieces.withColumn("window_start", F.explode(F.sequence("_from", upto, F.lit(size).cast("long"))))
    readings = F.when(F.col("window_start") == F.col("_w"), F.col("_n")).otherwise(0)
    return filled.select(*keys, "window_start", readings.alias("readings"), value)


def far_from_recent_mean(df: DataFrame, keys: list[str], ts: str, value: str, span: int, deviations: int,
                         least: int, buckets: int | None = None) -> DataFrame:
    """Rows whose two-decimal ``value`` lies more than ``deviations`` standard
    deviations from the mean of the key's rows of the ``span`` before its ``ts``.

    Rows of equal ``ts`` are no part of each other's past, and a past of fewer
    than ``least`` rows raises nothing.  Adds ``base_cnt`` and ``base_mean``.

    Every distinct time enters the past once and leaves it once, so the sums over
    the past are running sums over entries and exits, which :func:`.scan.running`
    splits for hot keys.  Sums are whole hundredths and the comparison
    multiplies out, so rounding never decides.
    """
    c = cents(F.col(value))
    times = df.groupBy(*keys, ts).agg(F.count("*").alias("_n"), F.sum(c).alias("_s"), F.sum(c * c).alias("_q"),
                                      F.min(c).alias("_lo"), F.max(c).alias("_hi"))
    leaving = F.struct((F.col(ts) + span + 1).alias("at"), F.lit(0).alias("enters"))
    entering = F.struct(F.col(ts).alias("at"), F.lit(1).alias("enters"))
    moves = times.withColumn("_m", F.explode(F.array(leaving, entering))).select("*", "_m.at", "_m.enters").drop("_m")
    sign = F.when(F.col("enters") == 1, 1).otherwise(-1)
    specs = [Running(f"_past{x}", "sum", sign * F.col(x), inclusive=False) for x in ("_n", "_s", "_q")]
    past = running(moves, keys, ["at", "enters"], specs, buckets, bucket_source=df.select(F.col(ts).alias("at"))).where("enters = 1")

    def far(x: Column) -> Column:
        n, s, q = (F.col(f"_past{k}").cast("decimal(18, 0)") for k in ("_n", "_s", "_q"))
        apart = (x * F.col("_past_n") - F.col("_past_s")).cast("decimal(18, 0)")
        return apart * apart > (n * q - s * s) * deviations**2

    # Of the values at one time the lowest or the highest is the farthest.
    some = past.where((F.col("_past_n") >= least) & (far(F.col("_lo")) | far(F.col("_hi")))).select(*keys, ts, "_past_n", "_past_s", "_past_q")
    return (df.join(some, [*keys, ts]).where(far(c))
              .withColumns({"base_cnt": F.col("_past_n"), "base_mean": F.col("_past_s") / F.col("_past_n") / 100})
              .drop("_past_n", "_past_s", "_past_q"))
