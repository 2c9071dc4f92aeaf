"""Relational upsert: update a row by key, insert it when absent.

The merge is a Spark plan (latest value per key joined with the table), so it
can also produce the new table directly.  Against a database, the latest rows
go to a staging table with Spark's JDBC writer and one ``MERGE`` statement
applies them; re-running it with the same staging rows changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sinks.kv import latest_per_key


def merge_latest(table: DataFrame, updates: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """The table after applying ``updates`` in ``order``: a key's value
    becomes that of its last update; other rows keep theirs; new keys are
    inserted.  No row is deleted."""
    latest = latest_per_key(updates, key, value, order).select(
        key, F.col(value).alias("_new"), F.lit(True).alias("_has_update"))
    merged = table.select(key, value).join(latest, on=key, how="full_outer")
    # A key present in the updates takes the update; others keep their value.
    picked = F.when(F.col("_has_update").isNotNull(), F.col("_new")).otherwise(F.col(value))
    return merged.select(key, picked.alias(value))


def upsert_sql(url: str, table: str, staging: str, key: str, *values: str) -> str:
    """One statement that updates known keys and inserts new ones, in the database's own dialect."""
    columns = ", ".join([key, *values])
    insert = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return f"{insert} ON DUPLICATE KEY UPDATE " + ", ".join(f"{v} = VALUES({v})" for v in values)
    if url.startswith("jdbc:postgresql:"):
        return f"{insert} ON CONFLICT ({key}) DO UPDATE SET " + ", ".join(f"{v} = EXCLUDED.{v}" for v in values)
    return (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{v} = s.{v}' for v in values)} "
            f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({', '.join(f's.{c}' for c in (key, *values))})")


class JdbcTable:
    """A table in a relational database reached through Spark's JDBC source.

    ``url``, ``user`` and ``password`` are job arguments; nothing is built in.
    """

    def __init__(self, url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None):
        self.url, self.table = url, table
        self.props = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v}

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.props)

    def upsert(self, updates: DataFrame, key: str, value: str, order: str) -> None:
        """Stage the latest row per key and merge it into the table."""
        self.upsert_rows(latest_per_key(updates, key, value, order).select(key, value), key)

    def upsert_rows(self, rows: DataFrame, key: str) -> None:
        """Stage rows, one per key, and merge all their columns into the table."""
        staging = f"{self.table}_staging"
        rows.write.mode("overwrite").jdbc(self.url, staging, properties=self.props)
        self._execute(rows.sparkSession, upsert_sql(self.url, self.table, staging, key, *[c for c in rows.columns if c != key]))

    def _execute(self, spark: SparkSession, sql: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.props.items():
            if k != "driver":
                props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(sql)
            stmt.close()
        finally:
            conn.close()
