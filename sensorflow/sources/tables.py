"""Landed Parquet tables and the reading record.

A reading is ``(seq, sensor_id, ts, temp)``: ``seq`` is the arrival order,
unique and never null; ``ts`` is event time as an epoch number (milliseconds
unless stated); ``temp`` is a double.  A *valid* reading has a non-null id,
ts and temp, and a temp that is not NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

READING_LOG_SCHEMA = "seq BIGINT, sensor_id STRING, ts BIGINT, temp DOUBLE, arrival_ts TIMESTAMP"
MESSAGE_SCHEMA = ("msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
                  "msg_key STRING, value STRING")
TEXT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, value STRING"
SENSOR_TEMP_SCHEMA = "sensor_id STRING, temp DOUBLE"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def reading_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_log")


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_temp")


def is_valid_reading(id_col: str = "sensor_id", ts_col: str = "ts",
                     temp_col: str = "temp") -> Column:
    """Non-null id, ts and temp, and a temp that is not NaN."""
    return (F.col(id_col).isNotNull() & F.col(ts_col).isNotNull()
            & F.col(temp_col).isNotNull() & ~F.isnan(F.col(temp_col)))


def valid_readings(df: DataFrame, id_col: str = "sensor_id", ts_col: str = "ts",
                   temp_col: str = "temp") -> DataFrame:
    """Keep valid readings; Null and NaN temps count as bad rows."""
    return df.where(is_valid_reading(id_col, ts_col, temp_col))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream, in micro-batches of up to so many files or bytes.

    The landed tables are single files in a shared folder, so the stream reads
    the folder and keeps only files of this table.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
