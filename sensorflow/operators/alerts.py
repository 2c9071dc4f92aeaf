"""Keyed alerts and timers: sudden jumps, sustained rises, timer events and
late-arrival audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Running, running


def jump_alert(df: DataFrame, keys: list[str], order: list[str], value: str = "temp",
               threshold: float = 10.0, buckets: int | None = None,
               bucket_order=None) -> DataFrame:
    """Rows whose value differs from the key's previous row by more than
    ``threshold`` (strictly).  Adds ``last_<value>``; a key's first row never
    alerts."""
    last = f"last_{value}"
    prev = running(df, keys, order, [Running(last, "prev", F.col(value))], buckets=buckets,
                   bucket_order=bucket_order)
    return prev.where(F.col(last).isNotNull() & (F.abs(F.col(value) - F.col(last)) > threshold))


def timer_events(df: DataFrame, keys: list[str], ts: str, delay: int, order_col: str = "seq",
                 deleted: DataFrame | None = None) -> DataFrame:
    """Every row emits ``(keys, at_ts = ts, value 1, seq)`` and sets a timer at
    ``ts + delay``; timers with equal key and time fire once, emitting
    ``(keys, at_ts, value 10, seq null)``.  All timers fire by the end.

    ``deleted`` holds timers ``(keys, at_ts)`` that were deleted before they
    fired; they emit nothing.
    """
    rows = df.select(*keys, F.col(ts).alias("at_ts"), F.lit(1).alias("value"),
                     F.col(order_col).alias("seq"))
    timers = df.select(*keys, (F.col(ts) + F.lit(delay)).alias("at_ts")).distinct()
    if deleted is not None:
        timers = timers.join(deleted.select(*keys, "at_ts"), on=keys + ["at_ts"], how="left_anti")
    fired = timers.select(*keys, "at_ts", F.lit(10).alias("value"), F.lit(None).cast("bigint").alias("seq"))
    return rows.unionByName(fired)


def late_audit(df: DataFrame, order: str = "seq", ts: str = "ts", delay: int = 1000,
               buckets: int | None = None) -> DataFrame:
    """Rows at or behind the watermark of all earlier arrivals.

    A row's watermark is the highest ``ts`` among rows with a smaller
    ``order``, minus ``delay``; the first row has none.  Adds ``watermark``
    and ``lag_ms`` (how far the row trails the highest earlier ts).  The
    running maximum runs over all keys together, cut into order buckets so it
    stays parallel.
    """
    out = running(df, [], [order], [Running("_hi", "max", F.col(ts), inclusive=False)], buckets=buckets)
    wm = F.col("_hi") - F.lit(delay)
    return (out.withColumn("watermark", wm)
               .where(F.col("watermark").isNotNull() & (F.col(ts) <= F.col("watermark")))
               .withColumn("lag_ms", F.col("watermark") + F.lit(delay) - F.col(ts))
               .drop("_hi"))


def rising_alert(df: DataFrame, keys: list[str], order: list[str], ts: str = "ts", value: str = "temp",
                 interval: int = 10_000, buckets: int | None = None) -> DataFrame:
    """Alert when a rise is not followed by a fall within ``interval``.

    Per key, in ``order`` (event time first): a strict rise with no pending
    deadline sets one at ``ts + interval``; a strict fall cancels it; a
    pending deadline at or before a row's ts fires before the row; every
    pending deadline fires at the end.  Output: ``keys, alert_ts``.

    Falls cut a key into runs, and a run's deadlines chain only through its
    own rises, so the work splits into independent ``(key, run)`` groups:

    1. the previous value (a skew-safe running scan) classifies rows as rises
       and falls;
    2. a running count of falls numbers the runs, and each fall gives the
       time that closes the run before it;
    3. the times of a run's rises are folded into its deadlines.

    Every rise of a run is above the one before, so values of two decimals
    bound a run's length by their range: about 115,000 rises from -999 to 150.
    """
    d = running(df, keys, order, [Running("_prev", "prev", F.col(value))], buckets=buckets,
                bucket_order=F.col(ts))
    delta = F.col(value) - F.col("_prev")
    d = d.withColumn("_fall", F.coalesce(delta < 0, F.lit(False))).withColumn(
        "_rise", F.coalesce(delta > 0, F.lit(False)))
    d = d.where(F.col("_fall") | F.col("_rise")).select(*keys, *dict.fromkeys(order + [ts]), "_fall", "_rise")
    runs = running(d, keys, order, [Running("_run", "sum", F.col("_fall").cast("bigint"))], buckets=buckets,
                   bucket_order=F.col(ts), bucket_source=df)
    # A fall closes the run before it, so it joins that run's group.
    group_run = F.when(F.col("_fall"), F.col("_run") - 1).otherwise(F.col("_run"))
    each = runs.groupBy(*keys, group_run.alias("_grp")).agg(
        F.sort_array(F.collect_list(F.when(~F.col("_fall"), F.col(ts)))).alias("_rises"),
        F.max(F.when(F.col("_fall"), F.col(ts))).alias("_close")).where(F.size("_rises") > 0)

    def state(deadline: Column, fired: Column) -> Column:
        return F.struct(deadline.alias("deadline"), fired.alias("fired"))

    def step(s: Column, t: Column) -> Column:
        return F.when(t >= s["deadline"], state(t + interval, F.array_append(s["fired"], s["deadline"]))).otherwise(s)

    # The first rise sets a deadline; a rise at or after a deadline fires it and sets the next.
    start = state(F.element_at("_rises", 1) + interval, F.array().cast("array<bigint>"))
    chained = each.select(*keys, "_close", F.aggregate("_rises", start, step).alias("_s"))
    # The last one fires unless the fall comes before it.
    last = F.when(F.col("_close") < F.col("_s.deadline"), F.col("_s.fired")).otherwise(F.array_append("_s.fired", F.col("_s.deadline")))
    return chained.select(*keys, F.explode(last).alias("alert_ts"))
