"""Headerless CSV tables with a declared schema, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Plain CSV: no header, no quoting, nulls as empty fields, spaces kept.
CSV_OPTIONS = {
    "header": "false",
    "quote": "",
    "escape": "",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as headerless, unquoted CSV files."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, view: str | None = None,
             strict: bool = True) -> DataFrame:
    """Read headerless CSV files with a declared schema (nothing inferred).

    With ``strict`` a line that does not fit the schema fails the job.  With
    ``view`` the table is registered under that name.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option(
        "mode", "FAILFAST" if strict else "PERMISSIVE")
    df = reader.csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def stream_csv(spark: SparkSession, path: str, schema: str, view: str | None = None) -> DataFrame:
    """New CSV files under ``path`` as a stream with a declared schema."""
    df = spark.readStream.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
