"""Streaming jobs: tables read as unbounded streams, written to checkpointed
sinks, and returned as the committed output.

Each job takes ``(spark, data_dir)`` plus an optional :class:`StreamOutput`;
without one it writes under the session's shared work folder.  Re-running a
job with the same output resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.parse import split_good_bad
from sensorflow.operators import alerts, rolling, windows, words
from sensorflow.operators.dedupe import RECORD_ID, drop_replays
from sensorflow.operators.routing import in_range
from sensorflow.plans import topic as topic_jobs
from sensorflow.session import ensure_state_store, ship_package
from sensorflow.sources.tables import READING_LOG_SCHEMA, is_valid_reading, stream_table
from sensorflow.sources.text import line_table_stream
from sensorflow.sources.topic import kafka_stream, landed_stream
from sensorflow.streaming.arrivals import ROWS, in_arrival_order
from sensorflow.streaming.processors import JumpAlert, RunningCount, WallClockRisingAlert, WallClockTimers
from sensorflow.streaming.runner import (StreamOutput, await_done, batch_folder, has_batches, run_every_second,
                                         run_to_files, run_until_timers_fire, start_batches)

#: Bytes that a core reads in about a second; bounds micro-batches that are committed every second.
BYTES_PER_CORE = 32 << 20


def _out(spark: SparkSession, out: StreamOutput | None, name: str) -> StreamOutput:
    return out or StreamOutput.fresh(spark, name)


def readings_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "reading_log", READING_LOG_SCHEMA, max_files_per_trigger)


# -- plain streams -------------------------------------------------------------

def text_line_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None) -> DataFrame:
    """Every line exactly once, ``(line_id, value)`` unchanged."""
    lines = line_table_stream(spark, data_dir).select("line_id", "value")
    return run_to_files(lines, _out(spark, out, "text_line_stream"))


def topic_value_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None) -> DataFrame:
    """Raw record values with their partition and offset, each record once.

    The stream lands every record as it arrives; copies are dropped from the
    landed table, so no ids are kept between micro-batches."""
    records = landed_stream(spark, data_dir).select(*RECORD_ID, "value")
    return drop_replays(run_to_files(records, _out(spark, out, "topic_value_stream")))


def checkpointed_reading_ingest(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """``reading_log`` streamed into a table; every row once, committed about every second.

    A micro-batch reads up to ``max_bytes_per_trigger`` (by default what all
    cores read in about a second), and at least one file."""
    size = max_bytes_per_trigger or BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    readings = stream_table(spark, data_dir, "reading_log", READING_LOG_SCHEMA, max_bytes_per_trigger=size)
    return run_every_second(readings, _out(spark, out, "reading_ingest"))


def sql_one_sensor_view(spark: SparkSession, data_dir: str, sensor: str = "sensor_2", view: str = "reading_stream",
                        out: StreamOutput | None = None) -> DataFrame:
    """A streaming view queried in SQL; its rows are only ever appended."""
    readings_stream(spark, data_dir).createOrReplaceTempView(view)
    picked = spark.sql(f"SELECT seq, sensor_id AS id, temp FROM {view} WHERE sensor_id = :sensor",
                       args={"sensor": sensor})
    return run_to_files(picked, _out(spark, out, "sql_one_sensor_view"))


# -- running results -------------------------------------------------------------
#
# The stream lands its rows in a checkpointed table, each exactly once.  The
# running result is then computed over that table, where a hot key is spread
# over many tasks; so it is the same however the input was cut into micro-batches.

def stream_word_count(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Every token occurrence with its word's running count."""
    lines = line_table_stream(spark, data_dir, max_files_per_trigger).select("line_id", "value")
    landed = run_to_files(lines, _out(spark, out, "stream_word_count"))
    return words.running_word_count(landed).select("line_id", "pos", "word", "running_count")


def temp_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0,
                    out: StreamOutput | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings more than ``threshold`` away from the sensor's reading before."""
    valid = _valid_stream(spark, data_dir, max_files_per_trigger).select("seq", "sensor_id", "temp")
    landed = run_to_files(valid, _out(spark, out, "temp_jump_alert"))
    return alerts.jump_alert(landed, ["sensor_id"], ["seq"], "temp", threshold).select("seq", "sensor_id", "last_temp", "temp")


def temp_jump_alert_stateful(spark: SparkSession, data_dir: str, threshold: float = 10.0,
                             out: StreamOutput | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Jump alerts with the previous temp per sensor in the state store
    (``transformWithStateInPandas``); a sensor's rows of one micro-batch are
    handled by one task."""
    ship_package(spark)
    ensure_state_store(spark)
    valid = readings_stream(spark, data_dir, max_files_per_trigger).where(is_valid_reading()).select(
        "seq", "sensor_id", "temp")
    alerts = valid.groupBy("sensor_id").transformWithStateInPandas(
        JumpAlert(["sensor_id"], ["seq"], ["seq", "temp"], "temp", threshold),
        "seq long, temp double, sensor_id string, last_temp double", "append", "None")
    return run_to_files(alerts, _out(spark, out, "temp_jump_alert_state")).select(
        "seq", "sensor_id", "last_temp", "temp")


def shard_running_count(spark: SparkSession, data_dir: str, shards: int = 4,
                        out: StreamOutput | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count per shard ``seq mod shards``; every shard is scanned in
    parallel even though each holds a quarter of the rows."""
    rows = readings_stream(spark, data_dir, max_files_per_trigger).select(
        "seq", F.pmod(F.col("seq"), F.lit(shards)).cast("int").alias("shard"))
    return rolling.running_count(run_to_files(rows, _out(spark, out, "shard_running_count")), ["shard"], ["seq"])


def keyed_running_count_stateful(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-sensor running count with the count in the state store
    (``transformWithStateInPandas``)."""
    ship_package(spark)
    ensure_state_store(spark)
    rows = readings_stream(spark, data_dir, max_files_per_trigger).where(F.col("sensor_id").isNotNull()).select(
        "seq", "sensor_id")
    counted = rows.groupBy("sensor_id").transformWithStateInPandas(
        RunningCount(["sensor_id"], ["seq"], ["seq"]), "seq long, sensor_id string, running_count long",
        "append", "None")
    return run_to_files(counted, _out(spark, out, "keyed_running_count_state")).select(
        "seq", "sensor_id", "running_count")


def word_count_table_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """A word-count table kept up to date as lines stream in.

    The streaming aggregate emits the changed words of each micro-batch
    (update mode); each batch lands in its own folder, rewritten whole if the
    batch is replayed, and the table is the newest count per word.
    """
    o = _out(spark, out, "word_count_table")
    counts = (words.tokens(line_table_stream(spark, data_dir, max_files_per_trigger), "value")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(o.path, batch_id))

    await_done(start_batches(counts, land, o.checkpoint, output_mode="update"))
    if not has_batches(spark, o.path):
        return spark.createDataFrame([], "word STRING, n BIGINT")
    # The table itself has one row per word: the newest counts of all batches.
    table = f"{o.path}-table"
    current_word_counts(spark, o.path).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def current_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts table: the newest row per word over all landed batches."""
    landed = spark.read.parquet(path)
    return landed.groupBy("word").agg(F.max_by("n", "batch").alias("n"))


# -- topic ingest ------------------------------------------------------------------

def ingest_topic(records: DataFrame, out: StreamOutput) -> tuple[str, str]:
    """Continuously ingest topic records: drop replays, parse, and land
    readings and rejects per micro-batch.  Returns the readings and reject
    folders.  The replay filter keeps the ids of all records seen in the
    state store, so copies arriving far apart still count once."""
    return land_topic(records.dropDuplicates(RECORD_ID), out)


def land_topic(records: DataFrame, out: StreamOutput) -> tuple[str, str]:
    """Parse topic records and land readings and rejects per micro-batch, replayed
    copies included.  Returns the readings and reject folders."""
    readings_dir, rejects_dir = f"{out.path}/readings", f"{out.path}/rejects"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = split_good_bad(batch, "value", keep=tuple(RECORD_ID) + ("msg_ts",))
            good.write.mode("overwrite").parquet(batch_folder(readings_dir, batch_id))
            bad.write.mode("overwrite").parquet(batch_folder(rejects_dir, batch_id))
        finally:
            batch.unpersist()

    await_done(start_batches(records, land, out.checkpoint))
    return readings_dir, rejects_dir


def _landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the micro-batches wrote; an empty table if there was no input."""
    return spark.read.parquet(path).drop("batch") if has_batches(spark, path) else spark.createDataFrame([], schema)


INGESTED_SCHEMA = "msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, sensor_id STRING, ts BIGINT, temp DOUBLE"
REJECT_SCHEMA = "msg_partition INT, msg_offset BIGINT, value STRING"


def ingest_topic_readings(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                          max_files_per_trigger: int | None = None, brokers: str | None = None,
                          topic: str = "sensor") -> DataFrame:
    """The readings table after ingesting the whole topic as a stream.  With
    ``brokers`` the records come from that live topic, else from its landed
    table in ``data_dir``; ``out`` says where readings and rejects go."""
    o = _out(spark, out, "ingest_topic")
    records = (kafka_stream(spark, brokers, topic) if brokers
               else landed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    readings_dir, _ = ingest_topic(records, o)
    return _landed(spark, readings_dir, INGESTED_SCHEMA).select(
        "msg_partition", "msg_offset", "msg_ts", "sensor_id", "ts", "temp")


def ingested_rejects(spark: SparkSession, out: StreamOutput) -> DataFrame:
    return _landed(spark, f"{out.path}/rejects", REJECT_SCHEMA)


def topic_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0,
                     out: StreamOutput | None = None) -> DataFrame:
    """Jump alerts from the topic: streamed ingest (bad lines to the reject
    table), then alerts over the ingested readings without their copies."""
    o = _out(spark, out, "topic_jump_alert")
    readings_dir, _ = land_topic(landed_stream(spark, data_dir), o)
    return topic_jobs.topic_jump_alert_from(drop_replays(_landed(spark, readings_dir, INGESTED_SCHEMA)), threshold)


def topic_rising_alert(spark: SparkSession, data_dir: str, interval_ms: int = 10_000,
                       out: StreamOutput | None = None) -> DataFrame:
    """Rising alerts from the topic: streamed ingest, then the event-time
    alert over the ingested readings without their copies."""
    o = _out(spark, out, "topic_rising_alert")
    readings_dir, _ = land_topic(landed_stream(spark, data_dir), o)
    return topic_jobs.topic_rising_alert_from(drop_replays(_landed(spark, readings_dir, INGESTED_SCHEMA)), interval_ms)


def topic_filter_to_topic(spark: SparkSession, data_dir: str, sensor: str = "sensor_2",
                          input_topic: str = "sensor", output_topic: str = "sensor_2_csv",
                          out: StreamOutput | None = None) -> DataFrame:
    """Read the topic as a stream, keep one sensor, and publish
    ``id,temperature`` CSV messages to another topic (landed as a table)."""
    if output_topic == input_topic:
        raise ValueError("the output topic must differ from the input topic")
    o = _out(spark, out, f"topic_{output_topic}")
    recs = landed_stream(spark, data_dir).dropDuplicates(RECORD_ID)
    good, _ = split_good_bad(recs, "value", keep=tuple(RECORD_ID))
    messages = topic_jobs.csv_messages_for_sensor(good, sensor)
    return run_to_files(messages, o)


# -- event time and wall-clock timers ------------------------------------------------

def _arriving_readings(spark: SparkSession, data_dir: str, out: StreamOutput, max_files_per_trigger: int | None,
                       rows_per_batch: int) -> DataFrame:
    """Valid readings in arrival order, up to ``rows_per_batch`` in a micro-batch."""
    readings = readings_stream(spark, data_dir, max_files_per_trigger)
    return in_arrival_order(readings, "seq", out, rows_per_batch).where(is_valid_reading())


def _event_time_readings(arriving: DataFrame, delay: str) -> DataFrame:
    return arriving.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)


def watermark_tumbling_max(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                           max_files_per_trigger: int | None = None, size: str = "15 seconds",
                           delay: str = "1 second", rows_per_batch: int = ROWS) -> DataFrame:
    """Streaming 15 s event-time windows of the highest temp and the ts of the
    last arrival, under a 1 s watermark: a window is emitted once the
    watermark passes its end, and rows arriving for a closed window are
    dropped."""
    o = _out(spark, out, "watermark_tumbling_max")
    ev = _event_time_readings(_arriving_readings(spark, data_dir, o, max_files_per_trigger, rows_per_batch), delay)
    agg = (ev.groupBy("sensor_id", F.window("event_time", size).alias("w"))
             .agg(F.max("temp").alias("max_temp"), F.max_by("ts", "seq").alias("latest_ts")))
    rows = agg.select("sensor_id", F.unix_millis(F.col("w.start")).alias("window_start"),
                      F.unix_millis(F.col("w.end")).alias("window_end"), "max_temp", "latest_ts")
    return run_to_files(rows, o, small_batches=True)


def over_two_rows_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                         max_files_per_trigger: int | None = None, delay: str = "1 second",
                         rows_per_batch: int = ROWS) -> DataFrame:
    """Count and mean over each reading and the two before it in event time,
    without the readings that arrive behind the 1 s watermark.  The stream
    drops those and lands the others; the frames are then computed over the
    landed readings, where a hot sensor is split over many tasks."""
    o = _out(spark, out, "over_two_rows_stream")
    ev = _event_time_readings(_arriving_readings(spark, data_dir, o, max_files_per_trigger, rows_per_batch), delay)
    # No two rows share batch and row, so this drops late rows only.
    on_time = run_to_files(ev.dropDuplicates(["batch", "row", "event_time"]).select("seq", "sensor_id", "ts", "temp"), o, small_batches=True)
    framed = windows.over_rows(on_time, ["sensor_id"], ["ts", "seq"], 3,
                               {"cnt": ("count", F.col("temp")), "avg_temp": ("avg", F.col("temp"))})
    return framed.select("sensor_id", "seq", "ts", "cnt", "avg_temp")


def processing_time_keyed_timers(spark: SparkSession, data_dir: str, delay_ms: int = 5_000,
                                 out: StreamOutput | None = None,
                                 max_files_per_trigger: int | None = None, rows_per_batch: int = ROWS) -> DataFrame:
    """``1`` per reading and ``10`` when a wall-clock timer set 5 s after the
    reading was processed fires."""
    ship_package(spark)
    ensure_state_store(spark)
    o = _out(spark, out, "processing_time_keyed_timers")
    valid = _arriving_readings(spark, data_dir, o, max_files_per_trigger, rows_per_batch).select("seq", "sensor_id", "ts")
    res = valid.groupBy("sensor_id").transformWithStateInPandas(
        WallClockTimers("sensor_id", "ts", "seq", delay_ms),
        "sensor_id string, at_ts long, value int, seq long", "append", "ProcessingTime")
    return run_until_timers_fire(res, o, delay_ms / 1000 + 3)


def processing_time_rising_alert(spark: SparkSession, data_dir: str, interval_ms: int = 10_000,
                                 out: StreamOutput | None = None,
                                 max_files_per_trigger: int | None = None, rows_per_batch: int = ROWS) -> DataFrame:
    """The rising alert with 10 s timers on the wall clock of the processing
    machine; rows of a sensor are taken in arrival order."""
    ship_package(spark)
    ensure_state_store(spark)
    o = _out(spark, out, "processing_time_rising_alert")
    valid = _arriving_readings(spark, data_dir, o, max_files_per_trigger, rows_per_batch).select("seq", "sensor_id", "temp")
    res = valid.groupBy("sensor_id").transformWithStateInPandas(
        WallClockRisingAlert("sensor_id", "seq", "temp", interval_ms),
        "sensor_id string, alert_ts long", "append", "ProcessingTime")
    return run_until_timers_fire(res, o, interval_ms / 1000 + 3)


# -- rolling aggregates and changelogs on streams ---------------------------------------

def _valid_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return readings_stream(spark, data_dir, max_files_per_trigger).where(is_valid_reading())


def rolling_min_reduce_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each streamed reading's ts with the sensor's lowest temp so far."""
    rows = _valid_stream(spark, data_dir, max_files_per_trigger).select("seq", "sensor_id", "ts", "temp")
    landed = run_to_files(rows, _out(spark, out, "rolling_min_stream"))
    return rolling.rolling_min(landed, ["sensor_id"], ["seq"]).select("seq", "sensor_id", "ts", "min_temp")


def max_temp_reading_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """For each streamed in-range reading, the sensor's hottest reading so far
    (the earliest on ties)."""
    rows = _valid_stream(spark, data_dir, max_files_per_trigger).where(in_range("temp", 0.0, 100.0)).select(
        "seq", "sensor_id", "ts", "temp")
    landed = run_to_files(rows, _out(spark, out, "max_temp_reading_stream"))
    best = rolling.rolling_max_by(landed, ["sensor_id"], "seq", "temp", ["ts"])
    return best.select("seq", "sensor_id", "best_seq", "best_ts", "best_temp")


def _keyed_readings(spark: SparkSession, data_dir: str, out: StreamOutput, max_files_per_trigger: int | None) -> DataFrame:
    rows = readings_stream(spark, data_dir, max_files_per_trigger).where(F.col("sensor_id").isNotNull())
    return run_to_files(rows.select("seq", "sensor_id"), out)


def keyed_running_count_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed readings numbered 1, 2, 3, ... per sensor."""
    landed = _keyed_readings(spark, data_dir, _out(spark, out, "keyed_running_count_stream"), max_files_per_trigger)
    return rolling.running_count(landed, ["sensor_id"], ["seq"])


def count_changelog_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The running count per sensor as retract/add rows, from a stream."""
    landed = _keyed_readings(spark, data_dir, _out(spark, out, "count_changelog_stream"), max_files_per_trigger)
    return rolling.count_changelog(landed, ["sensor_id"], ["seq"])


def avg_temp_changelog_stream(spark: SparkSession, data_dir: str, out: StreamOutput | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The running rounded mean per sensor as a retract changelog, from a stream."""
    rows = _valid_stream(spark, data_dir, max_files_per_trigger).select("seq", "sensor_id", "temp")
    landed = run_to_files(rows, _out(spark, out, "avg_changelog_stream"))
    return rolling.avg_changelog(landed, ["sensor_id"], ["seq"]).select("seq", "sensor_id", "is_add", "avg_temp")


def count_window_min_stream(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2,
                            out: StreamOutput | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """On every 2nd streamed reading of a sensor, the lowest temp of its last 10."""
    rows = _valid_stream(spark, data_dir, max_files_per_trigger).select("seq", "sensor_id", "temp")
    landed = run_to_files(rows, _out(spark, out, "count_window_stream"))
    framed = windows.count_window(landed, ["sensor_id"], ["seq"], size, slide, {"min_temp": ("min", F.col("temp"))})
    return framed.select("seq", "sensor_id", "min_temp")
