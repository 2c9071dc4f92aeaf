"""Jobs that watch and clean sensor readings: unusual temperatures, silent
sensors, minute series, the clean readings table and users' own functions.

Each job's SQL states the same result for a single machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import history
from sensorflow.operators.aggregates import UserAggregate, aggregate_by, register_aggregate
from sensorflow.session import scratch_path
from sensorflow.sources.tables import reading_log, valid_readings

KEY = ["sensor_id"]
VALID = "sensor_id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)"
IN_RANGE = f"{VALID} AND temp > 0 AND temp < 100"

# -- a user's own aggregate -----------------------------------------------------

#: The mean kinetic temperature in degrees Celsius: the constant temperature that
#: ages goods as fast as the varying one did.  The state is a sum of rates and a count.
KINETIC_MEAN = UserAggregate(
    start=(0.0, 0),
    step=lambda state, temp: (state[0] + math.exp(-10000 / (temp + 273.15)), state[1] + 1),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda state: 10000 / -math.log(state[0] / state[1]) - 273.15 if state[1] else None,
)

USER_AGGREGATE_SQL_SQL = f"""
SELECT sensor_id, 10000 / -ln(avg(exp(-10000 / (temp + 273.15)))) - 273.15 AS kinetic_temp
FROM reading_log WHERE {IN_RANGE} GROUP BY sensor_id
"""


def user_aggregate_sql(spark: SparkSession, data_dir: str, aggregate: UserAggregate = KINETIC_MEAN,
                       function: str = "kinetic_mean", name: str = "kinetic_temp", view: str = "readings") -> DataFrame:
    """Register ``aggregate`` and apply it to each sensor's temperatures between 0 and 100 in SQL."""
    reading_log(spark, data_dir).where(IN_RANGE).createOrReplaceTempView(view)
    register_aggregate(spark, function, aggregate)
    if not aggregate.merge:
        return spark.sql(f"SELECT sensor_id, {function}(temp) AS {name} FROM {view} GROUP BY sensor_id")
    return spark.sql(f"""
        SELECT sensor_id, {function}_merge(state) AS {name} FROM (
          SELECT sensor_id, {function}_state(temp) AS state
          FROM (SELECT sensor_id, temp, spark_partition_id() AS share FROM {view}) GROUP BY sensor_id, share)
        GROUP BY sensor_id""")


def user_aggregate(spark: SparkSession, data_dir: str, aggregate: UserAggregate = KINETIC_MEAN,
                   name: str = "kinetic_temp") -> DataFrame:
    """The result of :func:`user_aggregate_sql` by DataFrame calls."""
    return aggregate_by(reading_log(spark, data_dir).where(IN_RANGE), KEY, "temp", aggregate, name)


# -- alerts ---------------------------------------------------------------------------

UNUSUAL_TEMP_ALERT_SQL = f"""
WITH r AS (SELECT *, CAST(round(temp * 100) AS HUGEINT) AS c FROM reading_log WHERE {IN_RANGE}),
b AS (SELECT *, count(*) OVER w AS n, sum(c) OVER w AS s, sum(c * c) OVER w AS q FROM r
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING))
SELECT seq, sensor_id, ts, temp, n AS base_cnt, s / n / 100 AS base_mean
FROM b WHERE n >= 10 AND (c * n - s) * (c * n - s) > 9 * (n * q - s * s)
"""


def unusual_temp_alert(spark: SparkSession, data_dir: str, span_ms: int = 3_600_000, deviations: int = 3,
                       least: int = 10, buckets: int | None = None) -> DataFrame:
    """Readings more than three standard deviations from their sensor's mean of the hour before."""
    readings = reading_log(spark, data_dir).where(IN_RANGE).select("seq", "sensor_id", "ts", "temp")
    found = history.far_from_recent_mean(readings, KEY, "ts", "temp", span_ms, deviations, least, buckets)
    return found.select("seq", "sensor_id", "ts", "temp", "base_cnt", "base_mean")


SILENT_SENSOR_ALERT_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, ts FROM reading_log WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS resumed_ts FROM t)
SELECT sensor_id, ts AS last_ts, ts + 60000 AS alert_ts, resumed_ts
FROM n WHERE resumed_ts IS NULL OR resumed_ts - ts >= 60000
"""


def silent_sensor_alert(spark: SparkSession, data_dir: str, timeout_ms: int = 60_000) -> DataFrame:
    """Times after which a sensor sent nothing for a minute, and when it came back.

    Any reading shows that a sensor is alive, one without a temperature too.
    """
    return history.silences(reading_log(spark, data_dir).where("sensor_id IS NOT NULL AND ts IS NOT NULL"), KEY, "ts", timeout_ms)


# -- tables for other jobs ---------------------------------------------------------------

MINUTE_TEMP_SERIES_SQL = f"""
WITH m AS (SELECT sensor_id, ts - ((ts % 60000) + 60000) % 60000 AS minute_start, count(*) AS readings,
                  arg_max(temp, {{'ts': ts, 'seq': seq}}) AS temp
           FROM reading_log WHERE {VALID} GROUP BY ALL),
n AS (SELECT *, lead(minute_start) OVER (PARTITION BY sensor_id ORDER BY minute_start) AS following FROM m),
s AS (SELECT *, unnest(generate_series(minute_start, coalesce(following - 60000, minute_start), 60000)) AS made FROM n)
SELECT sensor_id, made AS minute_start, CASE WHEN made = minute_start THEN readings ELSE 0 END AS readings, temp FROM s
"""


def minute_temp_series(spark: SparkSession, data_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Each sensor's temperature for every minute, the last one carried over minutes without readings."""
    series = history.gapless_series(valid_readings(reading_log(spark, data_dir)), KEY, "ts", "seq", "temp", size_ms)
    return series.withColumnRenamed("window_start", "minute_start")


def clean_id(sensor_id: str = "sensor_id") -> Column:
    """An id without outer spaces, A-Z in lower case and with ``_`` for ``-``."""
    return F.translate(F.trim(sensor_id), "ABCDEFGHIJKLMNOPQRSTUVWXYZ-", "abcdefghijklmnopqrstuvwxyz_")


_CLEAN_ID = "translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz_')"
CLEAN_READINGS_TABLE_SQL = f"""
SELECT min(seq) AS seq, {_CLEAN_ID} AS sensor_id, ts, temp, arg_min(arrival_ts, seq) AS arrival_ts
FROM reading_log WHERE {IN_RANGE} AND {_CLEAN_ID} <> '' GROUP BY 2, ts, temp
"""


def clean_readings_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the readings table that other jobs share, and return it.

    Ids are unified (:func:`clean_id`) and of equal readings the first arrival
    stays.  ``out_dir`` (by default a new folder) gets ``readings``, ``quarantine``
    (bad rows unchanged, with a ``reason``) and ``counts`` (``kept``, ``repeated``
    and ``bad`` rows, which add up to the input).  Counts are gathered while the
    tables are written.
    """
    out_dir = out_dir or scratch_path(spark, "clean_readings")
    log, sensor = reading_log(spark, data_dir), clean_id()
    reason = (F.when(F.col("sensor_id").isNull(), "no id").when(sensor == "", "empty id").when(F.col("ts").isNull(), "no time")
              .when(F.col("temp").isNull() | F.isnan("temp"), "no temperature")
              .when((F.col("temp") <= 0) | (F.col("temp") >= 100), "temperature out of range"))
    bad, good = Observation(), Observation()
    log.withColumn("reason", reason).where("reason IS NOT NULL").observe(bad, F.count("*").alias("n")).write.parquet(f"{out_dir}/quarantine")
    # Arrival times never run against seq, so the least of each belongs to the same row.
    first = [F.min("seq").alias("seq"), F.min("arrival_ts").alias("arrival_ts")]
    kept = (log.where(reason.isNull()).groupBy(sensor.alias("sensor_id"), "ts", "temp").agg(*first, F.count("*").alias("n"))
               .observe(good, F.count("*").alias("kept"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    kept.select("seq", "sensor_id", "ts", "temp", "arrival_ts").write.parquet(f"{out_dir}/readings")
    counts = (good.get["kept"], good.get["n"] - good.get["kept"], bad.get["n"])
    spark.createDataFrame([counts], "kept BIGINT, repeated BIGINT, bad BIGINT").write.parquet(f"{out_dir}/counts")
    return spark.read.parquet(f"{out_dir}/readings")
