"""Key-value hash sink: ``HSET <hash> <field> <value>``, the last arrival wins.

Writes go out from the executors, one client per partition, with pipelined
commands.  Every write carries the arrival order of the reading it comes
from, and a store only replaces a field with a later one, so replaying any
part of the input (a retried task, a re-run batch) leaves the same hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import java_double_text
from sensorflow.session import ship_package


def latest_per_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """The value of each key's last arrival: ``(key, value, order)``."""
    best = F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("o")), F.col(order))
    return df.groupBy(key).agg(best.alias("_b")).select(key, F.col("_b.v").alias(value), F.col("_b.o").alias(order))


# Redis keeps the order of the last write in a companion hash; the script
# replaces a field only with a write of a higher order.
_SET_IF_NEWER = """
local cur = redis.call('HGET', KEYS[2], ARGV[1])
if (not cur) or tonumber(cur) <= tonumber(ARGV[3]) then
  redis.call('HSET', KEYS[1], ARGV[1], ARGV[2])
  redis.call('HSET', KEYS[2], ARGV[1], ARGV[3])
end
return 1
"""


class RedisHashWriter:
    """Pipelined conditional ``HSET`` through the ``redis`` client library."""

    def __init__(self, name: str, **conn):
        import redis  # only needed when writing to a live store

        self.client = redis.Redis(**conn)
        self.name = name
        self.script = self.client.register_script(_SET_IF_NEWER)

    def set_many(self, items: Iterable[tuple[str, str, int]], batch: int = 1000) -> None:
        pipe = self.client.pipeline(transaction=False)
        n = 0
        for field, value, order in items:
            self.script(keys=[self.name, f"{self.name}:order"], args=[field, value, order], client=pipe)
            n += 1
            if n % batch == 0:
                pipe.execute()
        pipe.execute()

    def close(self) -> None:
        self.client.close()


def write_hash(df: DataFrame, name: str, field_col: str, value_col: str, order_col: str,
               writer_factory: Callable[[str], object]) -> None:
    """Write ``(field, value, order)`` rows into hash ``name`` from the
    executors, with one client ``writer_factory(name)`` per partition."""
    rows = df.select(F.col(field_col).alias("f"), F.col(value_col).cast("string").alias("v"),
                     F.col(order_col).cast("bigint").alias("o"))
    ship_package(df.sparkSession)

    def per_partition(it: Iterator) -> None:
        w = writer_factory(name)
        try:
            w.set_many((r.f, r.v, r.o) for r in it)
        finally:
            w.close()

    rows.foreachPartition(per_partition)


def latest_temp_hash(readings: DataFrame, id_col: str = "sensor_id", temp_col: str = "temp",
                     order_col: str = "seq") -> DataFrame:
    """Per sensor, the temp of its last arrival as Java number text, with the
    arrival order that makes the write replay-safe."""
    latest = latest_per_key(readings, id_col, temp_col, order_col)
    return latest.select(F.col(id_col).alias("field"), java_double_text(temp_col).alias("value"),
                         F.col(order_col).alias("ord"))
