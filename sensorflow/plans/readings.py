"""Jobs over ``reading_log``: projections, filters, routing, rolling
aggregates, windows, alerts and changelogs.

Arrival order is ``seq``; event time is ``ts`` in epoch milliseconds.  Unless
a job says otherwise it works on valid readings (non-null id, ts and temp,
temp not NaN), and ids are compared exactly as written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.hashing import register_hash_function
from sensorflow.operators import alerts, rolling, routing, windows
from sensorflow.session import scratch_path
from sensorflow.sources.tables import reading_log, valid_readings

KEY = ["sensor_id"]
ARRIVAL = ["seq"]
EVENT = ["ts", "seq"]

VALID = "sensor_id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)"


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(reading_log(spark, data_dir))


# -- projections, filters and routing ---------------------------------------

PROJECT_ID_TEMP_SQL = "SELECT seq, sensor_id AS id, temp FROM reading_log"


def project_id_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as ``(seq, id, temp)``; nothing filtered."""
    return reading_log(spark, data_dir).select("seq", F.col("sensor_id").alias("id"), "temp")


FILTER_TEMP_RANGE_SQL = """
SELECT * FROM reading_log WHERE temp > 0 AND temp < 100 AND NOT isnan(temp)
"""


def filter_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``0 < temp < 100``; other columns play no part."""
    return routing.filter_range(reading_log(spark, data_dir), "temp", 0.0, 100.0)


TAG_HIGH_LOW_SQL = f"""
SELECT seq, sensor_id, temp, CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS tag
FROM reading_log WHERE {VALID}
"""


def tag_high_low(spark: SparkSession, data_dir: str, tags: tuple[str, ...] = ("high", "low")) -> DataFrame:
    """Valid readings tagged ``high`` (temp > 30) or ``low``; keeps ``tags``."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "temp")
    return routing.tag_high_low(df, "temp", 30.0, tags)


KEY_PARTITION_READINGS_SQL = "SELECT * FROM reading_log"


def key_partition_readings(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """All readings, hash-partitioned so each sensor sits in one partition."""
    return routing.key_partition(reading_log(spark, data_dir), KEY, partitions)


UNION_ALL_BRANCHES_SQL = f"""
SELECT seq, sensor_id, ts, temp FROM reading_log WHERE {VALID} AND temp > 30
UNION ALL SELECT seq, sensor_id, ts, temp FROM reading_log WHERE {VALID} AND NOT temp > 30
UNION ALL SELECT seq, sensor_id, ts, temp FROM reading_log WHERE {VALID}
"""


def union_all_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, low and all branches merged, duplicates kept.

    Each reading is on its high or low branch and on the one of all readings,
    so one pass over the input emits it once for each.
    """
    df = _valid(spark, data_dir).select("seq", "sensor_id", "ts", "temp")
    branches = F.array(routing.high_low_tag("temp", 30.0), F.lit("all"))
    return df.withColumn("branch", F.explode(branches)).drop("branch")


HIGH_LOW_SPLIT_CONNECT_SQL = f"""
SELECT seq, sensor_id, CASE WHEN temp > 30 THEN temp END AS temp,
       CASE WHEN temp > 30 THEN 'high temp warning' ELSE 'temp normal' END AS status
FROM reading_log WHERE {VALID}
"""


def high_low_split_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """High rows become ``(id, temp, 'high temp warning')``, low rows
    ``(id, 'temp normal')``; one status stream from one pass over the input."""
    high = F.col("temp") > 30.0
    return _valid(spark, data_dir).select(
        "seq", "sensor_id", F.when(high, F.col("temp")).alias("temp"),
        F.when(high, "high temp warning").otherwise("temp normal").alias("status"))


SIDE_OUTPUT_HIGH_LOW_SQL = f"""
SELECT seq, sensor_id, ts, temp, CASE WHEN temp > 30 THEN 'main' ELSE 'lowTemp' END AS branch
FROM reading_log WHERE {VALID}
"""


def side_output_high_low(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route readings above 30 to ``main`` and the rest to ``lowTemp``.

    Both outputs are written to ``out_dir`` (by default a new folder) in one
    pass over the input, one folder each, and read back from there.
    """
    df = _valid(spark, data_dir).select("seq", "sensor_id", "ts", "temp")
    tagged = df.withColumn("branch", routing.side_output_tag("temp", 30.0, "lowTemp"))
    out_dir = out_dir or scratch_path(spark, "side-outputs")
    routing.write_side_outputs(tagged, out_dir)
    return spark.read.parquet(out_dir).select("seq", "sensor_id", "ts", "temp", "branch")


def task_index_map(spark: SparkSession, data_dir: str, setup: Callable[[int], object] = routing.start_task_clock,
                   teardown: Callable[[object], None] = routing.log_task_time) -> DataFrame:
    """Every reading with the index of the task that handled it.

    Each task runs ``setup`` before its first row and ``teardown`` after its
    last, also when it fails; by default they log the task's time.
    """
    return routing.map_with_task_index(reading_log(spark, data_dir), ["seq", "sensor_id"], setup, teardown)


SHUFFLE_READINGS_SQL = "SELECT * FROM reading_log"


def shuffle_readings(spark: SparkSession, data_dir: str, seed: int = 42,
                     partitions: int | None = None) -> DataFrame:
    """All readings spread evenly at random (repeatably per seed)."""
    return routing.random_shuffle(reading_log(spark, data_dir), seed, "seq", partitions)


SQL_ONE_SENSOR_VIEW_SQL = "SELECT seq, sensor_id AS id, temp FROM reading_log WHERE sensor_id = 'sensor_2'"


def sql_one_sensor_view(spark: SparkSession, data_dir: str, view: str = "readings",
                        sensor: str = "sensor_2") -> DataFrame:
    """Name the readings as a view and select one sensor's id and temp in SQL."""
    reading_log(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, sensor_id AS id, temp FROM {view} WHERE sensor_id = :sensor",
                     args={"sensor": sensor})


# -- grouped aggregates ------------------------------------------------------

GROUP_COUNT_PER_SENSOR_SQL = """
SELECT sensor_id, count(*) AS cnt FROM reading_log WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""


def group_count_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact sensor id."""
    df = reading_log(spark, data_dir).where(F.col("sensor_id").isNotNull())
    return df.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("cnt"))


GROUP_ROUNDED_AVG_SQL = f"""
SELECT sensor_id,
       floor((sum(CAST(round(temp * 100) AS BIGINT)) * 2 + count(*)) / (2 * count(*))) / 100.0 AS avg_temp
FROM reading_log WHERE {VALID} GROUP BY sensor_id
"""


def group_rounded_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the mean rounded half up to two decimals."""
    return rolling.group_rounded_avg(_valid(spark, data_dir), KEY, "temp", "avg_temp")


# -- rolling aggregates ------------------------------------------------------

MAX_TEMP_READING_BY_SENSOR_SQL = """
SELECT seq, sensor_id,
       arg_max(seq, struct_pack(t := temp, s := -seq)) OVER w AS best_seq,
       arg_max(ts, struct_pack(t := temp, s := -seq)) OVER w AS best_ts,
       max(temp) OVER w AS best_temp
FROM reading_log
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temp > 0 AND temp < 100 AND NOT isnan(temp)
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def max_temp_reading_by_sensor(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """For each in-range reading, the sensor's hottest reading so far."""
    df = routing.filter_range(_valid(spark, data_dir), "temp", 0.0, 100.0).select("seq", "sensor_id", "ts", "temp")
    out = rolling.rolling_max_by(df, KEY, "seq", "temp", ["ts"], prefix="best_", buckets=buckets)
    return out.select("seq", "sensor_id", "best_seq", "best_ts", "best_temp")


ROLLING_MIN_REDUCE_SQL = f"""
SELECT seq, sensor_id, ts,
       min(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temp
FROM reading_log WHERE {VALID}
"""


def rolling_min_reduce(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Each reading's ts with the sensor's lowest temp so far."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "ts", "temp")
    return rolling.rolling_min(df, KEY, ARRIVAL, "temp", "min_temp", buckets).select(
        "seq", "sensor_id", "ts", "min_temp")


KEYED_RUNNING_COUNT_SQL = """
SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS running_count
FROM reading_log WHERE sensor_id IS NOT NULL
"""


def keyed_running_count(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Readings numbered 1, 2, 3, ... per sensor in arrival order."""
    df = reading_log(spark, data_dir).where(F.col("sensor_id").isNotNull()).select("seq", "sensor_id")
    return rolling.running_count(df, KEY, ARRIVAL, "running_count", buckets)


RUNNING_LATEST_MAX_STATE_SQL = f"""
SELECT seq, sensor_id, ts AS latest_ts,
       max(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
FROM reading_log WHERE {VALID}
"""


def running_latest_max_state(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Reducing state (latest ts, max temp) after each reading."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "ts", "temp")
    return rolling.latest_and_max(df, KEY, ARRIVAL, "ts", "temp", buckets).select(
        "seq", "sensor_id", "latest_ts", "max_temp")


SHARD_RUNNING_COUNT_SQL = """
SELECT seq, CAST(seq % 4 AS INTEGER) AS shard,
       row_number() OVER (PARTITION BY seq % 4 ORDER BY seq) AS running_count
FROM reading_log
"""


def shard_running_count(spark: SparkSession, data_dir: str, shards: int = 4,
                        buckets: int | None = None) -> DataFrame:
    """Running row count per explicit shard ``seq mod shards``."""
    df = reading_log(spark, data_dir).select(
        "seq", F.pmod(F.col("seq"), F.lit(shards)).cast("int").alias("shard"))
    return rolling.running_count(df, ["shard"], ARRIVAL, "running_count", buckets)


COUNT_CHANGELOG_SQL = """
WITH k AS (
  SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k
  FROM reading_log WHERE sensor_id IS NOT NULL)
SELECT seq, sensor_id, true AS is_add, k AS cnt FROM k
UNION ALL SELECT seq, sensor_id, false AS is_add, k - 1 AS cnt FROM k WHERE k > 1
"""


def count_changelog(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Running count per sensor as retract and add rows."""
    df = reading_log(spark, data_dir).where(F.col("sensor_id").isNotNull()).select("seq", "sensor_id")
    return rolling.count_changelog(df, KEY, ARRIVAL, buckets).select("seq", "sensor_id", "is_add", "cnt")


AVG_TEMP_CHANGELOG_SQL = f"""
WITH r AS (
  SELECT seq, sensor_id, CAST(round(temp * 100) AS BIGINT) AS c FROM reading_log WHERE {VALID}),
s AS (
  SELECT seq, sensor_id, c,
         sum(c) OVER w AS s, count(*) OVER w AS n
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (
  SELECT seq, sensor_id, n,
         floor((2 * s + n) / (2 * n)) / 100.0 AS cur,
         CASE WHEN n > 1 THEN floor((2 * (s - c) + (n - 1)) / (2 * (n - 1))) / 100.0 END AS prev
  FROM s)
SELECT seq, sensor_id, true AS is_add, cur AS avg_temp FROM v WHERE n = 1 OR prev <> cur
UNION ALL SELECT seq, sensor_id, false AS is_add, prev AS avg_temp FROM v WHERE n > 1 AND prev <> cur
"""


def avg_temp_changelog(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Running rounded mean per sensor as a retract changelog."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "temp")
    return rolling.avg_changelog(df, KEY, ARRIVAL, "temp", "avg_temp", buckets).select(
        "seq", "sensor_id", "is_add", "avg_temp")


# -- windows -----------------------------------------------------------------

TUMBLING_10S_COUNT_AVG_SQL = f"""
SELECT sensor_id, ts - (ts % 10000 + 10000) % 10000 + 10000 AS window_end,
       count(*) AS cnt, avg(temp) AS avg_temp
FROM reading_log WHERE {VALID} GROUP BY ALL
"""


def tumbling_10s_count_avg(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Per sensor and 10 s event-time window: count, mean temp, window end."""
    out = windows.tumbling(_valid(spark, data_dir), KEY, "ts", size_ms,
                           [F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp")])
    return out.select("sensor_id", "window_end", "cnt", "avg_temp")


TUMBLING_15S_MIN_SQL = f"""
SELECT sensor_id, ts - (ts % 15000 + 15000) % 15000 AS window_start,
       ts - (ts % 15000 + 15000) % 15000 + 15000 AS window_end, min(temp) AS min_temp
FROM reading_log WHERE {VALID} GROUP BY ALL
"""


def tumbling_15s_min(spark: SparkSession, data_dir: str, size_ms: int = 15_000) -> DataFrame:
    """Per sensor and 15 s event-time window, the lowest temp."""
    return windows.tumbling(_valid(spark, data_dir), KEY, "ts", size_ms, [F.min("temp").alias("min_temp")])


TUMBLING_MAX_LATEST_SQL = f"""
SELECT sensor_id, ts - (ts % 15000 + 15000) % 15000 AS window_start,
       ts - (ts % 15000 + 15000) % 15000 + 15000 AS window_end,
       max(temp) AS max_temp, arg_max(ts, seq) AS latest_ts
FROM reading_log WHERE {VALID} GROUP BY ALL
"""


def tumbling_max_latest(spark: SparkSession, data_dir: str, size_ms: int = 15_000) -> DataFrame:
    """Per sensor and 15 s event-time window: highest temp and the ts of the
    last reading to arrive."""
    return windows.tumbling(_valid(spark, data_dir), KEY, "ts", size_ms,
                            [F.max("temp").alias("max_temp"), F.max_by("ts", "seq").alias("latest_ts")])


PROCESSING_TIME_WINDOW_MAX_SQL = f"""
SELECT sensor_id, time_bucket(INTERVAL 15 SECOND, arrival_ts::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 15 SECOND, arrival_ts::TIMESTAMP) + INTERVAL 15 SECOND AS window_end,
       max(temp) AS max_temp, arg_max(ts, seq) AS latest_ts
FROM reading_log WHERE {VALID} GROUP BY ALL
"""


def processing_time_window_max(spark: SparkSession, data_dir: str, duration: str = "15 seconds") -> DataFrame:
    """Per sensor and 15 s window of arrival time: highest temp and the ts of
    the last reading to arrive."""
    return windows.processing_time_tumbling(
        _valid(spark, data_dir), KEY, "arrival_ts", duration,
        [F.max("temp").alias("max_temp"), F.max_by("ts", "seq").alias("latest_ts")])


COUNT_WINDOW_MIN_SQL = f"""
WITH r AS (
  SELECT seq, sensor_id,
         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k,
         min(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m
  FROM reading_log WHERE {VALID})
SELECT seq, sensor_id, m AS min_temp FROM r WHERE k % 2 = 0
"""


def count_window_min(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2,
                     buckets: int | None = None, block_rows: int = 1 << 20) -> DataFrame:
    """On every 2nd reading of a sensor, the lowest temp of its last 10."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "temp")
    out = windows.count_window(df, KEY, ARRIVAL, size, slide, {"min_temp": ("min", F.col("temp"))},
                               buckets=buckets, block_rows=block_rows)
    return out.select("seq", "sensor_id", "min_temp")


OVER_TWO_ROWS_AVG_SQL = f"""
SELECT seq, sensor_id, ts, count(*) OVER w AS cnt, avg(temp) OVER w AS avg_temp
FROM reading_log WHERE {VALID}
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_two_rows_avg(spark: SparkSession, data_dir: str, buckets: int | None = None,
                      block_rows: int = 1 << 20) -> DataFrame:
    """Count and mean temp over each reading and the two before it in event time."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "ts", "temp")
    out = windows.over_rows(df, KEY, EVENT, 3, {"cnt": ("count", F.col("temp")), "avg_temp": ("avg", F.col("temp"))},
                            buckets=buckets, block_rows=block_rows)
    return out.select("seq", "sensor_id", "ts", "cnt", "avg_temp")


ASSIGN_EVENT_TIME_SQL = f"""
SELECT seq, sensor_id, temp, make_timestamp(ts * 1000) AS event_time FROM reading_log WHERE {VALID}
"""


def assign_event_time(spark: SparkSession, data_dir: str, unit: str = "ms", delay: str = "1 second") -> DataFrame:
    """Valid readings with ``event_time`` from ``ts`` and a 1 s watermark declared."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "temp", "ts")
    return with_event_time(df, "ts", unit, delay).select("seq", "sensor_id", "temp", "event_time")


def with_event_time(df: DataFrame, ts: str = "ts", unit: str = "ms", delay: str = "1 second",
                    out: str = "event_time") -> DataFrame:
    """Add an event-time timestamp from an epoch number and declare the
    out-of-order bound as the watermark delay."""
    conv = {"ms": F.timestamp_millis, "s": F.timestamp_seconds}[unit]
    return df.withColumn(out, conv(F.col(ts))).withWatermark(out, delay)


# -- alerts and timers ---------------------------------------------------------

TEMP_JUMP_ALERT_SQL = f"""
SELECT seq, sensor_id, last_temp, temp FROM (
  SELECT seq, sensor_id, temp, lag(temp) OVER (PARTITION BY sensor_id ORDER BY seq) AS last_temp
  FROM reading_log WHERE {VALID})
WHERE abs(temp - last_temp) > 10.0
"""


def temp_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0,
                    buckets: int | None = None) -> DataFrame:
    """Readings that differ from the sensor's previous one by more than 10."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "temp")
    return alerts.jump_alert(df, KEY, ARRIVAL, "temp", threshold, buckets).select(
        "seq", "sensor_id", "last_temp", "temp")


KEYED_TIMER_EVENTS_SQL = f"""
SELECT sensor_id, ts AS at_ts, 1 AS value, seq FROM reading_log WHERE {VALID}
UNION ALL
SELECT DISTINCT sensor_id, ts + 5000 AS at_ts, 10 AS value, CAST(NULL AS BIGINT) AS seq
FROM reading_log WHERE {VALID}
"""


def keyed_timer_events(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """``1`` per reading and ``10`` per distinct timer ``(sensor, ts + 5 s)``."""
    return alerts.timer_events(_valid(spark, data_dir), KEY, "ts", delay_ms)


RISING_TEMP_ALERT_SQL = f"""
WITH RECURSIVE
r AS (SELECT sensor_id AS id, ts, seq, temp FROM reading_log WHERE {VALID}),
d AS (SELECT *, temp - lag(temp) OVER (PARTITION BY id ORDER BY ts, seq) AS delta FROM r),
s AS (SELECT *,
        count(*) FILTER (delta < 0) OVER (PARTITION BY id ORDER BY ts, seq) AS run,
        min(ts) FILTER (delta < 0) OVER (PARTITION BY id ORDER BY ts, seq
          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_fall
      FROM d),
up AS (SELECT * FROM s WHERE delta > 0),
arm AS (SELECT id, run, next_fall, min(ts) AS ts FROM up GROUP BY ALL
        UNION ALL
        SELECT u.id, u.run, u.next_fall, min(u.ts)
        FROM arm a JOIN up u ON u.id = a.id AND u.run = a.run AND u.ts >= a.ts + 10000
        GROUP BY ALL)
SELECT id AS sensor_id, ts + 10000 AS alert_ts FROM arm
WHERE next_fall IS NULL OR next_fall >= ts + 10000
"""


def rising_temp_alert(spark: SparkSession, data_dir: str, interval_ms: int = 10_000,
                      buckets: int | None = None) -> DataFrame:
    """Alerts when a sensor's temp rises and does not fall for 10 s of event time."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "ts", "temp")
    return alerts.rising_alert(df, KEY, EVENT, "ts", "temp", interval_ms, buckets)


LATE_READING_AUDIT_SQL = f"""
WITH r AS (
  SELECT seq, sensor_id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark
  FROM reading_log WHERE {VALID})
SELECT seq, sensor_id, ts, watermark, watermark + 1000 - ts AS lag_ms FROM r WHERE ts <= watermark
"""


def late_reading_audit(spark: SparkSession, data_dir: str, delay_ms: int = 1_000,
                       buckets: int | None = None) -> DataFrame:
    """Readings at or behind the 1 s watermark of all earlier arrivals."""
    df = _valid(spark, data_dir).select("seq", "sensor_id", "ts")
    return alerts.late_audit(df, "seq", "ts", delay_ms, buckets).select(
        "seq", "sensor_id", "ts", "watermark", "lag_ms")


# -- SQL with user functions ---------------------------------------------------

# UTF-16 code units of an id: one per character, two (a surrogate pair) for
# characters beyond U+FFFF.
_UTF16_UNITS = """flatten(list_transform(list_filter(string_split(sensor_id, ''), lambda c: c <> ''),
    lambda c: CASE WHEN unicode(c) >= 65536
                   THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                   ELSE [unicode(c)] END))"""

SENSOR_ID_HASH_SQL_SQL = """
SELECT seq, sensor_id, ts,
       CAST(((list_reduce(list_prepend(0::BIGINT, list_transform(UNITS, lambda u: u::BIGINT)),
                          lambda h, u: (h * 31 + u) % 4294967296) * 21 + 2147483648) % 4294967296) - 2147483648
            AS INTEGER) AS hash_code
FROM reading_log WHERE sensor_id IS NOT NULL
""".replace("UNITS", _UTF16_UNITS)


def sensor_id_hash_sql(spark: SparkSession, data_dir: str, factor: int = 21,
                       function: str = "hash_code", view: str = "readings") -> DataFrame:
    """Register the id hash as a SQL function and call it from SQL."""
    reading_log(spark, data_dir).createOrReplaceTempView(view)
    register_hash_function(spark, function, factor)
    return spark.sql(f"SELECT seq, sensor_id, ts, {function}(sensor_id) AS hash_code "
                     f"FROM {view} WHERE sensor_id IS NOT NULL")


SPLIT_ID_LATERAL_SQL = r"""
WITH r AS (
  SELECT seq, sensor_id, ts, temp, string_split(sensor_id, '_') AS parts FROM reading_log WHERE VALID),
t AS (
  SELECT *, CASE WHEN len(parts) = 1 THEN parts
                 ELSE parts[1:coalesce(list_max(list_transform(range(1, len(parts) + 1),
                                                               lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END)), 0)]
            END AS kept
  FROM r),
u AS (SELECT seq, sensor_id, ts, temp, kept, unnest(range(0, len(kept))) AS p FROM t)
SELECT seq, sensor_id, ts, temp, CAST(p AS INTEGER) AS pos, kept[p + 1] AS word,
       CAST(length(kept[p + 1]) + length(regexp_replace(kept[p + 1], '[^\x{10000}-\x{10FFFF}]', '', 'g'))
            AS INTEGER) AS length
FROM u
""".replace("VALID", VALID)


def split_id_lateral(spark: SparkSession, data_dir: str, function: str = "split_parts",
                     view: str = "readings", sep: str = "_") -> DataFrame:
    """A table function splitting the id on ``_``, joined laterally in SQL.

    The function is registered as a SQL table function (a generator over the
    Java-style split, with UTF-16 lengths) and called as ``LATERAL``.
    """
    valid = _valid(spark, data_dir)
    valid.createOrReplaceTempView(view)
    register_split_function(spark, function, sep)
    return spark.sql(
        f"SELECT r.seq, r.sensor_id, r.ts, r.temp, t.pos, t.word, t.length "
        f"FROM {view} r, LATERAL {function}(r.sensor_id) t")


def register_split_function(spark: SparkSession, name: str = "split_parts", sep: str = "_") -> str:
    """Register ``name(s) -> TABLE(pos INT, word STRING, length INT)``."""
    body = (f"SELECT CAST(p.pos AS INT) AS pos, p.word, "
            f"CAST(octet_length(encode(p.word, 'UTF-16BE')) DIV 2 AS INT) AS length "
            f"FROM (SELECT posexplode({_trimmed_split_sql('s', sep)}) AS (pos, word)) p")
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(f"CREATE TEMPORARY FUNCTION {name}(s STRING) "
              f"RETURNS TABLE(pos INT, word STRING, length INT) RETURN {body}")
    return name


def _trimmed_split_sql(arg: str, sep: str) -> str:
    """SQL text of :func:`sensorflow.functions.text.trimmed_split`."""
    stripped = f"regexp_replace({arg}, '[{sep}]+\\\\z', '')"
    return (f"CASE WHEN {arg} = '' THEN array('') WHEN {stripped} = '' THEN CAST(array() AS array<string>) "
            f"ELSE split({stripped}, '[{sep}]', -1) END")
