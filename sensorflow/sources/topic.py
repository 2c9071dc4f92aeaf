"""The ``sensor`` message topic, live or landed.

A topic record is ``(msg_partition, msg_offset, msg_ts, msg_key, value)``.
Live topics are read with Spark's Kafka source; a landed topic is a table of
records as they were read, where a record may have landed more than once.
Both give the same columns, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sources.tables import MESSAGE_SCHEMA, sensor_messages, stream_table


def from_kafka_frame(df: DataFrame) -> DataFrame:
    """Kafka source rows as topic records; ``(partition, offset)`` is the
    record's position and arrival order within a partition."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to a live topic as an unbounded stream of records."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka_frame(reader.load())


def kafka_csv_stream(spark: SparkSession, servers: str, topic: str, strict: bool = False,
                     **options: str) -> tuple[DataFrame, DataFrame]:
    """A live topic of ``id,ts,temp`` CSV messages as ``(readings, rejects)``
    streams, parsed by the shared line parser."""
    from sensorflow.functions.parse import split_good_bad

    records = kafka_stream(spark, servers, topic, **options)
    return split_good_bad(records, "value", keep=("msg_partition", "msg_offset", "msg_ts"), strict=strict)


def landed_stream(spark: SparkSession, data_dir: str, table: str = "sensor_messages",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic table read as a stream of records."""
    return stream_table(spark, data_dir, table, MESSAGE_SCHEMA, max_files_per_trigger)


def landed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_messages(spark, data_dir)
