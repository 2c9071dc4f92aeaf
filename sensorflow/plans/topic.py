"""Jobs over the ``sensor`` topic as landed in ``sensor_messages``.

Records are identified by ``(msg_partition, msg_offset)``; copies of a record
that landed more than once count once.  Values are parsed as ``id,ts,temp``
by :mod:`sensorflow.functions.parse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.parse import split_good_bad, with_parsed
from sensorflow.functions.text import java_double_text, trimmed_split
from sensorflow.operators import alerts, windows
from sensorflow.operators.dedupe import RECORD_ID, drop_replays
from sensorflow.session import scratch_path
from sensorflow.sources.topic import landed_batch

ARRIVAL = ["msg_ts", "msg_partition", "msg_offset"]

# Records parsed as id,ts,temp in DuckDB: the fields after dropping trailing
# empty ones, then the ts and temp rules.
PARSED_SQL = r"""
WITH m AS (SELECT DISTINCT * FROM sensor_messages),
s AS (SELECT *, string_split(value, ',') AS parts FROM m),
f AS (
  SELECT *, CASE WHEN len(parts) = 1 THEN parts
                 ELSE parts[1:coalesce(list_max(list_transform(range(1, len(parts) + 1),
                                                               lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END)), 0)]
            END AS fields
  FROM s),
p AS (SELECT msg_partition, msg_offset, msg_ts, value, fields[1] AS id, fields[2] AS ts_s,
             trim(fields[3], ' ') AS temp_s, len(fields) AS nf FROM f)
SELECT *, coalesce(value IS NOT NULL AND nf >= 3
                   AND regexp_full_match(ts_s, '[+-]?[0-9]{1,19}') AND TRY_CAST(ts_s AS BIGINT) IS NOT NULL
                   AND regexp_full_match(temp_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(temp_s AS DOUBLE)), false) AS ok
FROM p
"""

GOOD_SQL = f"""
SELECT msg_partition, msg_offset, msg_ts, id AS sensor_id, CAST(ts_s AS BIGINT) AS ts, CAST(temp_s AS DOUBLE) AS temp
FROM ({PARSED_SQL}) WHERE ok
"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_batch(spark, data_dir)


def parse_records(records: DataFrame, strict: bool = False, keep: tuple[str, ...] = tuple(RECORD_ID)
                  ) -> tuple[DataFrame, DataFrame]:
    """Distinct records split into parsed readings and rejects.

    Parsing is a per-row expression, so it runs before the replay removal and
    only the narrow parsed rows (or the rejects) are shuffled.
    """
    good, bad = split_good_bad(records, "value", keep=keep, strict=strict)
    return drop_replays(good), drop_replays(bad)


PARSE_SENSOR_LINES_SQL = f"SELECT msg_partition, msg_offset, sensor_id, ts, temp FROM ({GOOD_SQL})"


def parse_sensor_lines(spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Readings parsed from distinct records.

    Readings and bad lines are written in one pass to ``out_dir`` (by default
    a new folder): readings under ``ok=true``, bad lines with their raw value
    under ``ok=false``.  ``strict`` fails the job on the first bad line
    instead and writes nothing."""
    if strict:
        good, _ = parse_records(_records(spark, data_dir), strict=True)
        return good.select(*RECORD_ID, "sensor_id", "ts", "temp")
    lines = with_parsed(_records(spark, data_dir).select(*RECORD_ID, "value"))
    lines = drop_replays(lines.select(*RECORD_ID, "_parsed.*", F.when(~F.col("_parsed.ok"), F.col("value")).alias("value")))
    out_dir = out_dir or scratch_path(spark, "parsed-lines")
    lines.write.mode("overwrite").partitionBy("ok").parquet(out_dir)
    return spark.read.schema(lines.schema).parquet(out_dir).where("ok").select(*RECORD_ID, "sensor_id", "ts", "temp")


REJECT_BAD_LINES_SQL = f"SELECT msg_partition, msg_offset, value FROM ({PARSED_SQL}) WHERE NOT ok"


def reject_bad_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Distinct records that do not parse, with their raw value, written to
    ``quarantine_dir`` (by default a new folder) and read back."""
    _, bad = parse_records(_records(spark, data_dir))
    bad = bad.select("msg_partition", "msg_offset", "value")
    quarantine_dir = quarantine_dir or scratch_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


EXPLODE_LINE_FIELDS_SQL = r"""
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, value FROM sensor_messages WHERE value IS NOT NULL),
s AS (SELECT *, string_split(value, ',') AS parts FROM m),
f AS (
  SELECT *, CASE WHEN len(parts) = 1 THEN parts
                 ELSE parts[1:coalesce(list_max(list_transform(range(1, len(parts) + 1),
                                                               lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END)), 0)]
            END AS fields
  FROM s),
u AS (SELECT msg_partition, msg_offset, fields, unnest(range(0, len(fields))) AS p FROM f)
SELECT msg_partition, msg_offset, CAST(p AS INTEGER) AS pos, fields[p + 1] AS field FROM u
"""


def explode_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated field of each distinct record."""
    recs = drop_replays(_records(spark, data_dir).select(*RECORD_ID, "value")).where(F.col("value").isNotNull())
    return recs.select(*RECORD_ID, F.posexplode(trimmed_split("value", ",")).alias("pos", "field"))


DEDUPE_REPLAYED_MESSAGES_SQL = "SELECT DISTINCT * FROM sensor_messages"


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record id, all columns unchanged."""
    return drop_replays(_records(spark, data_dir))


TOPIC_JUMP_ALERT_SQL = f"""
SELECT msg_partition, msg_offset, sensor_id, last_temp, temp FROM (
  SELECT *, lag(temp) OVER (PARTITION BY sensor_id ORDER BY msg_ts, msg_partition, msg_offset) AS last_temp
  FROM ({GOOD_SQL}))
WHERE abs(temp - last_temp) > 10.0
"""


def topic_jump_alert_from(readings: DataFrame, threshold: float = 10.0, buckets: int | None = None) -> DataFrame:
    """Jump alerts over parsed topic readings in arrival order
    ``(msg_ts, msg_partition, msg_offset)``."""
    out = alerts.jump_alert(readings, ["sensor_id"], ARRIVAL, "temp", threshold, buckets,
                            bucket_order=F.col("msg_ts"))
    return out.select("msg_partition", "msg_offset", "sensor_id", "last_temp", "temp")


def topic_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0,
                     buckets: int | None = None) -> DataFrame:
    """Parse, drop replays, and alert on jumps of more than 10 degrees."""
    good, _ = parse_records(_records(spark, data_dir), keep=tuple(RECORD_ID) + ("msg_ts",))
    return topic_jump_alert_from(good, threshold, buckets)


TOPIC_RISING_ALERT_SQL = f"""
WITH RECURSIVE
r AS (SELECT sensor_id AS id, ts, msg_partition, msg_offset, temp FROM ({GOOD_SQL})),
d AS (SELECT *, temp - lag(temp) OVER (PARTITION BY id ORDER BY ts, msg_partition, msg_offset) AS delta FROM r),
s AS (SELECT *,
        count(*) FILTER (delta < 0) OVER (PARTITION BY id ORDER BY ts, msg_partition, msg_offset) AS run,
        min(ts) FILTER (delta < 0) OVER (PARTITION BY id ORDER BY ts, msg_partition, msg_offset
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


def topic_rising_alert_from(readings: DataFrame, interval_ms: int = 10_000, buckets: int | None = None) -> DataFrame:
    return alerts.rising_alert(readings, ["sensor_id"], ["ts", "msg_partition", "msg_offset"], "ts", "temp",
                               interval_ms, buckets)


def topic_rising_alert(spark: SparkSession, data_dir: str, interval_ms: int = 10_000,
                       buckets: int | None = None) -> DataFrame:
    """Parse, drop replays, and alert on rises not followed by a fall within 10 s."""
    good, _ = parse_records(_records(spark, data_dir))
    return topic_rising_alert_from(good, interval_ms, buckets)


TOPIC_TUMBLING_15S_MIN_SQL = f"""
SELECT sensor_id, ts - (ts % 15000 + 15000) % 15000 AS window_start,
       ts - (ts % 15000 + 15000) % 15000 + 15000 AS window_end, min(temp) AS min_temp
FROM ({GOOD_SQL}) GROUP BY ALL
"""


def topic_tumbling_15s_min_from(readings: DataFrame, size_ms: int = 15_000) -> DataFrame:
    return windows.tumbling(readings, ["sensor_id"], "ts", size_ms, [F.min("temp").alias("min_temp")])


def topic_tumbling_15s_min(spark: SparkSession, data_dir: str, size_ms: int = 15_000) -> DataFrame:
    """Parse, drop replays, and take each sensor's lowest temp per 15 s window."""
    good, _ = parse_records(_records(spark, data_dir))
    return topic_tumbling_15s_min_from(good, size_ms)


TOPIC_FILTER_TO_TOPIC_SQL = f"""
SELECT msg_partition, msg_offset, sensor_id || ',' || CAST(temp AS VARCHAR) AS value
FROM ({GOOD_SQL}) WHERE sensor_id = 'sensor_2'
"""


def csv_messages_for_sensor(readings: DataFrame, sensor: str = "sensor_2") -> DataFrame:
    """Parsed readings of one sensor as ``id,temperature`` CSV message values.

    Columns bind by position, so ``temp`` travels as the second CSV field
    named ``temperature``.
    """
    kept = readings.where(F.col("sensor_id") == F.lit(sensor))
    return kept.select(*RECORD_ID, F.concat(F.col("sensor_id"), F.lit(","), java_double_text("temp")).alias("value"))


def topic_filter_to_topic(spark: SparkSession, data_dir: str, sensor: str = "sensor_2") -> DataFrame:
    """The messages that the topic-to-topic job publishes (batch form)."""
    good, _ = parse_records(_records(spark, data_dir))
    return csv_messages_for_sensor(good, sensor)


TOPIC_VALUE_STREAM_SQL = "SELECT DISTINCT msg_partition, msg_offset, value FROM sensor_messages"
