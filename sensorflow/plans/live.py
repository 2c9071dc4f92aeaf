"""Jobs over live input that keep a table, a board or a changelog up to date.

Each lands its stream with a checkpoint and works on what has landed, so a
stop, a restart or a replayed record changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.dedupe import RECORD_ID
from sensorflow.operators.folds import UserFold, latest_changelog, running_fold
from sensorflow.operators.scan import position, trailing
from sensorflow.plans import streams, topic as topic_jobs
from sensorflow.plans.monitoring import IN_RANGE, VALID
from sensorflow.session import scratch_path
from sensorflow.sinks.jdbc import JdbcTable
from sensorflow.sinks.topic import publish
from sensorflow.sources.tables import reading_log
from sensorflow.sources.topic import kafka_stream, landed_stream
from sensorflow.streaming.runner import StreamOutput, has_batches, run_to_files

KEY = ["sensor_id"]

# -- the board of all sensors ------------------------------------------------------

TOPIC_SENSOR_BOARD_SQL = f"""
WITH r AS (SELECT *, row_number() OVER w AS o, lag(temp) OVER w AS before FROM ({topic_jobs.GOOD_SQL})
           WINDOW w AS (PARTITION BY sensor_id ORDER BY msg_ts, msg_partition, msg_offset))
SELECT sensor_id, count(*) AS readings, arg_max(ts, o) AS last_ts, arg_max(temp, o) AS last_temp, max(temp) AS max_temp,
       count(*) FILTER (abs(temp - before) > 10.0) AS jumps
FROM r GROUP BY sensor_id
"""


def topic_sensor_board(spark: SparkSession, data_dir: str, brokers: str | None = None, topic: str = "sensor",
                       alert_topic: str = "sensor_jumps", store: JdbcTable | None = None, threshold: float = 10.0,
                       out: StreamOutput | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One status row for each sensor, kept from the live topic.

    One stream lands the records of ``topic`` (from ``brokers``, else from its
    landed table in ``data_dir``): readings, and bad records with their raw value
    under ``rejects``.  Then every jump of more than ``threshold`` that was not
    published before goes to ``alert_topic``, and the board is upserted into
    ``store`` by ``sensor_id``, or written as a new table without one.

    Run it again with the same ``out`` to take in what has arrived since.  A
    message names its record; if a run dies while it publishes, the next one
    publishes those messages again.
    """
    if alert_topic == topic:
        raise ValueError("the alert topic must differ from the input topic")
    o = out or StreamOutput.fresh(spark, "sensor_board")
    records = kafka_stream(spark, brokers, topic) if brokers else landed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    readings_dir, _ = streams.land_topic(records, o)
    readings = streams._landed(spark, readings_dir, streams.INGESTED_SCHEMA).distinct()

    jumps_dir = scratch_path(spark, "jumps")
    topic_jobs.topic_jump_alert_from(readings, threshold).write.parquet(jumps_dir)
    jumps = spark.read.parquet(jumps_dir)
    published = f"{o.path}/published"
    new = jumps.join(spark.read.parquet(published), RECORD_ID, "left_anti") if has_batches(spark, published) else jumps
    new_dir = scratch_path(spark, "new-jumps")
    new.withColumn("value", F.to_json(F.struct(*jumps.columns))).write.parquet(new_dir)
    new = spark.read.parquet(new_dir)
    publish(new, alert_topic, brokers, f"{o.path}/topics", topic, key_col="sensor_id")
    new.select(*RECORD_ID).write.mode("append").parquet(published)

    last = F.max_by(F.struct("ts", "temp"), F.struct(*topic_jobs.ARRIVAL))
    board = readings.groupBy(*KEY).agg(F.count("*").alias("readings"), last.alias("last"), F.max("temp").alias("max_temp"))
    board = board.join(jumps.groupBy(*KEY).agg(F.count("*").alias("jumps")), KEY, "left").select(
        "sensor_id", "readings", F.col("last.ts").alias("last_ts"), F.col("last.temp").alias("last_temp"), "max_temp",
        F.coalesce("jumps", F.lit(0)).alias("jumps"))
    if store:
        store.upsert_rows(board, "sensor_id")
        return store.read(spark)
    board_dir = scratch_path(spark, "board")
    board.write.parquet(board_dir)
    return spark.read.parquet(board_dir)


# -- readings as a stream --------------------------------------------------------------

def _arrived(spark: SparkSession, data_dir: str, out: StreamOutput | None, max_files_per_trigger: int | None) -> DataFrame:
    """All readings that have arrived, landed through a checkpointed stream."""
    return run_to_files(streams.readings_stream(spark, data_dir, max_files_per_trigger), out or StreamOutput.fresh(spark, "readings"))


SPIKE_FILTERED_TEMPS_SQL = f"""
SELECT seq, sensor_id, recent_temps, list_aggregate(recent_temps, 'median') AS median_temp FROM (
  SELECT seq, sensor_id, list(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS 9 PRECEDING) AS recent_temps
  FROM reading_log WHERE {VALID})
"""


def spike_filtered_temps(spark: SparkSession, data_dir: str, size: int = 10, out: StreamOutput | None = None,
                         max_files_per_trigger: int | None = None, buckets: int | None = None) -> DataFrame:
    """For each reading the last ``size`` temperatures of its sensor, oldest first, and their median."""
    readings = _arrived(spark, data_dir, out, max_files_per_trigger).where(VALID).select("seq", "sensor_id", "temp")
    placed = position(readings, KEY, ["seq"], "pos", buckets)
    listed = trailing(placed, KEY, "pos", size, {"recent_temps": ("list", F.col("temp"))})
    ranked, n = F.sort_array("recent_temps"), F.size("recent_temps")
    middle = (F.get(ranked, F.floor((n - 1) / 2).cast("int")) + F.get(ranked, F.floor(n / 2).cast("int"))) / 2
    return listed.select("seq", "sensor_id", "recent_temps", middle.alias("median_temp"))


FLEET_STATUS_CHANGELOG_SQL = f"""
WITH r AS (SELECT seq, sensor_id, CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS status FROM reading_log WHERE {VALID}),
p AS (SELECT *, lag(status) OVER (PARTITION BY sensor_id ORDER BY seq) AS old FROM r),
d AS (SELECT seq, status, 1 AS d FROM p WHERE old IS DISTINCT FROM status
      UNION ALL SELECT seq, old, -1 FROM p WHERE old <> status),
c AS (SELECT *, sum(d) OVER (PARTITION BY status ORDER BY seq) AS cnt FROM d)
SELECT seq, status, false AS is_add, CAST(cnt - d AS BIGINT) AS cnt FROM c WHERE cnt - d > 0
UNION ALL SELECT seq, status, true, CAST(cnt AS BIGINT) FROM c WHERE cnt > 0
"""


def fleet_status_changelog(spark: SparkSession, data_dir: str, amount: str = "1", name: str = "cnt", out: StreamOutput | None = None,
                           max_files_per_trigger: int | None = None, buckets: int | None = None) -> DataFrame:
    """Changelog of the number of sensors that are high (last temperature above 30) or low.

    ``amount`` is what a sensor's last reading adds to its status, as SQL of a
    whole number: 1 counts sensors, ``round(temp * 100)`` sums temperatures.
    """
    readings = _arrived(spark, data_dir, out, max_files_per_trigger).where(VALID)
    status = F.when(F.col("temp") > 30, "high").otherwise("low")
    changes = latest_changelog(readings, KEY, "seq", status, F.expr(amount).cast("bigint"), name, buckets)
    return changes.withColumnRenamed("group", "status")


# -- a user's own fold ---------------------------------------------------------------------

def smoothing(weight: float) -> UserFold:
    """Exponential smoothing: the first value, then ``(1 - weight) * before + weight * value``.

    A part holds how much of the value before it is left after it, what its rows
    add to that, and its own value with nothing before it.
    """
    return UserFold(
        lift=lambda x: (1 - weight, weight * x, x),
        join=lambda a, b: (a[0] * b[0], b[0] * a[1] + b[1], b[0] * a[2] + b[1]),
        result=lambda part: part[2],
    )


#: Values of more than 400 readings ago weigh less than a rounding error.
USER_FOLD_SMOOTHING_SQL = f"""
SELECT seq, sensor_id, list_reduce(temps, lambda a, x: 0.9::DOUBLE * a + 0.1::DOUBLE * x) AS smoothed_temp FROM (
  SELECT seq, sensor_id, list(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS 400 PRECEDING) AS temps
  FROM reading_log WHERE {IN_RANGE})
"""


def user_fold_smoothing(spark: SparkSession, data_dir: str, fold: UserFold = smoothing(0.1), name: str = "smoothed_temp",
                        buckets: int | None = None) -> DataFrame:
    """Fold each sensor's temperatures between 0 and 100 in arrival order, with the value after every reading."""
    readings = reading_log(spark, data_dir).where(IN_RANGE).select("seq", "sensor_id", "temp")
    return running_fold(readings, KEY, "seq", "temp", fold, name, buckets).select("seq", "sensor_id", name)
