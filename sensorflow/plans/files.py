"""Jobs over headerless CSV files of readings.

Both jobs take file locations as arguments: they read CSV with a declared
schema (no header, nothing inferred), register the table under a name, and
query it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.sinks.csv import read_csv, write_csv

READING_CSV_SCHEMA = "id STRING, ts BIGINT, temp DOUBLE, seq BIGINT"
READING_CSV_SCHEMA_NO_SEQ = "id STRING, ts BIGINT, temp DOUBLE"
ID_TEMP_CSV_SCHEMA = "id STRING, temp DOUBLE"


def csv_reading_scan(spark: SparkSession, csv_path: str, view: str = "readings_csv") -> DataFrame:
    """Readings from headerless CSV as a typed table named ``view``; a line
    that does not fit the schema fails the job."""
    read_csv(spark, csv_path, READING_CSV_SCHEMA, view=view, strict=True)
    return spark.table(view)


def csv_filter_to_csv(spark: SparkSession, csv_path: str, out_path: str, sensor: str = "sensor_2",
                      view: str = "readings_csv") -> DataFrame:
    """Keep one sensor's ``(id, temp)`` from CSV readings and write them as
    headerless CSV; returns the rows read back from the written files."""
    read_csv(spark, csv_path, READING_CSV_SCHEMA_NO_SEQ, view=view, strict=True)
    picked = spark.sql(f"SELECT id, temp FROM {view} WHERE id = :sensor", args={"sensor": sensor})
    write_csv(picked, out_path)
    return read_csv(spark, out_path, ID_TEMP_CSV_SCHEMA, strict=True)
