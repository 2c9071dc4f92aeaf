"""Search-index sink: one document of string fields per reading.

Document ids are derived from the reading's identity, so indexing the same
reading again overwrites its document instead of adding one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import java_double_text
from sensorflow.session import ship_package


def document_id(id_col: str = "sensor_id", order_col: str = "seq") -> Column:
    """A stable text id from ``(sensor id, arrival order)``: the order plus a
    digest of the id, so distinct readings never share an id."""
    return F.concat(F.col(order_col).cast("string"), F.lit("-"),
                    F.substring(F.sha2(F.col(id_col), 256), 1, 16))


def reading_documents(readings: DataFrame) -> DataFrame:
    """``(seq, doc_id, id, temp, ts)`` with every field as a string."""
    return readings.select(
        "seq", document_id().alias("doc_id"), F.col("sensor_id").alias("id"),
        java_double_text("temp").alias("temp"), F.col("ts").cast("string").alias("ts"))


class ElasticsearchWriter:
    """Bulk ``index`` requests by id through the ``elasticsearch`` client."""

    def __init__(self, index: str, hosts: list[str], **conn):
        from elasticsearch import Elasticsearch  # only needed for a live index
        from elasticsearch.helpers import bulk

        self.client = Elasticsearch(hosts, **conn)
        self.bulk = bulk
        self.index = index

    def index_many(self, docs: Iterable[tuple[str, dict]]) -> None:
        actions = ({"_op_type": "index", "_index": self.index, "_id": i, "_source": d} for i, d in docs)
        self.bulk(self.client, actions, chunk_size=1000)

    def close(self) -> None:
        self.client.close()


def write_documents(docs: DataFrame, index: str, id_col: str, fields: list[str],
                    writer_factory: Callable[[str], object]) -> None:
    """Index ``fields`` of every row under its ``id_col`` from the executors,
    with one bulk client ``writer_factory(index)`` per partition."""
    ship_package(docs.sparkSession)
    rows = docs.select(id_col, *fields)

    def per_partition(it: Iterator) -> None:
        w = writer_factory(index)
        try:
            w.index_many((r[id_col], {f: r[f] for f in fields}) for r in it)
        finally:
            w.close()

    rows.foreachPartition(per_partition)
