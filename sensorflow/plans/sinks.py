"""Jobs that deliver readings to outside stores: a topic, a key-value hash, a
search index and a relational table.

Each job encodes the rows with DataFrame expressions, hands them to a
transport, and returns what the store holds afterwards.  Without a live
address the rows are written as a table, by default under the session's shared
work folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import scratch_path
from sensorflow.sinks import index as index_sink
from sensorflow.sinks import kv
from sensorflow.sinks import topic as topic_sink
from sensorflow.sinks.jdbc import JdbcTable, merge_latest
from sensorflow.sources.tables import reading_log, sensor_temp, valid_readings

VALID = "sensor_id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)"

PUBLISH_READINGS_TO_TOPIC_SQL = f"""
SELECT seq, 'SensorReading(id=' || sensor_id || ', ts=' || CAST(ts AS VARCHAR) || ', temp='
            || CAST(temp AS VARCHAR) || ')' AS value
FROM reading_log WHERE {VALID}
"""


def publish_readings_to_topic(spark: SparkSession, data_dir: str, topic: str = "sensor_readings",
                              servers: str | None = None, landing_dir: str | None = None,
                              input_topic: str = "sensor") -> DataFrame:
    """Publish every valid reading as ``SensorReading(id=..., ts=..., temp=...)``.

    Returns the published messages with their ``seq``.
    """
    msgs = valid_readings(reading_log(spark, data_dir)).select(
        "seq", topic_sink.reading_record_text().alias("value"), F.col("sensor_id").alias("key"))
    landing = landing_dir or scratch_path(spark, "topics")
    where = topic_sink.publish(msgs, topic, servers=servers, landing_dir=landing, input_topic=input_topic,
                               key_col="key")
    if servers:
        return msgs.select("seq", "value")
    return spark.read.parquet(where).select("seq", "value")


LATEST_TEMP_TO_KV_SQL = f"""
SELECT sensor_id AS field, CAST(arg_max(temp, seq) AS VARCHAR) AS value
FROM reading_log WHERE {VALID} GROUP BY sensor_id
"""


def latest_temp_to_kv(spark: SparkSession, data_dir: str, hash_name: str = "sensor_temp",
                      writer_factory: Callable[[str], object] | None = None, table_dir: str | None = None) -> DataFrame:
    """Set field ``sensor_id`` of hash ``sensor_temp`` to the temp of the
    sensor's last-arriving valid reading; returns the fields and values.

    ``writer_factory(name)`` opens a client with ``set_many`` and ``close``,
    such as :class:`sensorflow.sinks.kv.RedisHashWriter`.  Without one the
    hash is a Parquet table named after it in ``table_dir``, written anew."""
    rows = kv.latest_temp_hash(valid_readings(reading_log(spark, data_dir)))
    if writer_factory:
        kv.write_hash(rows, hash_name, "field", "value", "ord", writer_factory)
        return rows.select("field", "value")
    table = f"{table_dir or scratch_path(spark, 'kv')}/{hash_name}"
    rows.select("field", "value").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


INDEX_READING_DOCUMENTS_SQL = f"""
SELECT seq, CAST(seq AS VARCHAR) || '-' || substr(sha256(sensor_id), 1, 16) AS doc_id, sensor_id AS id,
       CAST(temp AS VARCHAR) AS temp, CAST(ts AS VARCHAR) AS ts
FROM reading_log WHERE {VALID}
"""


def index_reading_documents(spark: SparkSession, data_dir: str, index: str = "sensor",
                            writer_factory: Callable[[str], object] | None = None, table_dir: str | None = None) -> DataFrame:
    """Index every valid reading as a document of strings; replays
    overwrite by id.  Returns the documents with their seq.

    ``writer_factory(index)`` opens a client with ``index_many`` and
    ``close``, such as :class:`sensorflow.sinks.index.ElasticsearchWriter`.
    Without one the index is a Parquet table named after it in ``table_dir``,
    written anew."""
    docs = index_sink.reading_documents(valid_readings(reading_log(spark, data_dir)))
    if writer_factory:
        index_sink.write_documents(docs, index, "doc_id", ["seq", "id", "temp", "ts"], writer_factory)
        return docs
    table = f"{table_dir or scratch_path(spark, 'index')}/{index}"
    docs.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


UPSERT_SENSOR_TEMP_SQL = f"""
WITH l AS (SELECT sensor_id, arg_max(temp, seq) AS temp FROM reading_log WHERE {VALID} GROUP BY sensor_id)
SELECT coalesce(l.sensor_id, t.sensor_id) AS sensor_id,
       CASE WHEN l.sensor_id IS NOT NULL THEN l.temp ELSE t.temp END AS temp
FROM sensor_temp t FULL OUTER JOIN l ON t.sensor_id = l.sensor_id
"""


def upsert_sensor_temp(spark: SparkSession, data_dir: str, jdbc: JdbcTable | None = None,
                       table_dir: str | None = None) -> DataFrame:
    """Merge the readings into ``sensor_temp``: update by id, insert new ids.

    With ``jdbc`` the merge runs in the database (staging table plus one
    ``MERGE``) and the table is read back.  Otherwise the merged table is
    written as a new version in ``table_dir`` and read back.
    """
    readings = valid_readings(reading_log(spark, data_dir)).select("sensor_id", "temp", "seq")
    if jdbc is not None:
        jdbc.upsert(readings, "sensor_id", "temp", "seq")
        return jdbc.read(spark)
    merged = merge_latest(sensor_temp(spark, data_dir), readings, "sensor_id", "temp", "seq")
    target = table_dir or scratch_path(spark, "sensor_temp")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
