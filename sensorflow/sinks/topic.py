"""Publishing messages to a topic.

A message is a ``value`` string with an optional ``key``.  With broker
addresses the messages go to Kafka through Spark's Kafka sink; otherwise they
land as a topic table in a folder (one file set per publish), the same shape
as a landed topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import java_double_text


def reading_record_text(id_col: str = "sensor_id", ts_col: str = "ts", temp_col: str = "temp") -> Column:
    """``SensorReading(id=<id>, ts=<ts>, temp=<temp>)`` with Java number text."""
    return F.concat(F.lit("SensorReading(id="), F.col(id_col), F.lit(", ts="), F.col(ts_col).cast("string"),
                    F.lit(", temp="), java_double_text(temp_col), F.lit(")"))


def publish(df: DataFrame, topic: str, servers: str | None = None, landing_dir: str | None = None,
            input_topic: str | None = None, key_col: str | None = None) -> str:
    """Publish ``df.value`` (and ``key_col`` as the key) to ``topic``.

    Returns where the messages went.  The output topic must differ from the
    topic the messages were read from.
    """
    if input_topic is not None and topic == input_topic:
        raise ValueError("the output topic must differ from the input topic")
    cols = [F.col("value").cast("string").alias("value")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    if servers:
        (df.select(*cols).write.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return f"kafka://{servers}/{topic}"
    if landing_dir is None:
        raise ValueError("give broker addresses or a landing folder")
    target = f"{landing_dir.rstrip('/')}/{topic}"
    df.write.mode("append").parquet(target)
    return target
