"""Per-row results of users' own folds, and changelogs of grouped results."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from sensorflow.operators.buckets import with_order_bucket
from sensorflow.operators.scan import Running, running
from sensorflow.session import ship_package


@dataclass(frozen=True)
class UserFold:
    """A fold over values in order, such that stretches of rows can be folded apart.

    ``lift`` makes a part of one value, ``join`` a part of two neighbouring ones
    (the earlier first; it must be associative), and ``result`` the outcome after
    the last row of a part.  ``returns`` is the SQL type of the outcome.
    """

    lift: Callable[[Any], Any]
    join: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    returns: str = "double"


def running_fold(df: DataFrame, keys: list[str], order: str, value: str, fold: UserFold, name: str,
                 buckets: int | None = None) -> DataFrame:
    """Add ``fold`` of ``value`` over each row and all rows of its key before it.

    ``order`` must be unique within a key; keys are not null.  The order is cut into
    buckets, so that a hot key is folded in many tasks: each ``(key, bucket)`` gives
    one part, the parts of a key are joined in order, and each bucket is then
    folded from the part before it.  Tasks pass over sorted rows once, so that many
    keys with few rows in each bucket cost no more than few keys with many.
    """
    ship_package(df.sparkSession)
    base = with_order_bucket(df, F.col(order), "_bkt", buckets)
    columns, part = df.columns, [*keys, "_bkt"]
    part_schema = StructType([*(base.schema[k] for k in part), StructField("_part", BinaryType())])
    out_schema = StructType([*df.schema, *StructType.fromDDL(f"`{name}` {fold.returns}")])
    part_types, out_type = to_arrow_schema(part_schema), to_arrow_schema(out_schema).field(name).type

    def values(rows: pa.RecordBatch) -> list:
        return rows.column(value).to_pandas().tolist()

    def parts_of(rows: list[tuple]) -> pa.RecordBatch:
        by_column = zip(*rows) if rows else [()] * len(part_types)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(by_column, part_types)], part_types.names)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = last = None
        for rows in batches:
            done = []
            for key, x in zip(zip(*(rows.column(k).to_pylist() for k in part)), values(rows)):
                if key == now:
                    last = fold.join(last, fold.lift(x))
                else:
                    if now is not None:
                        done.append((*now, pickle.dumps(last)))
                    now, last = key, fold.lift(x)
            yield parts_of(done)
        if now is not None:
            yield parts_of([(*now, pickle.dumps(last))])

    def earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = None, b""
        for parts in batches:
            done = []
            for *key, bucket, own in zip(*(parts.column(c).to_pylist() for c in part_types.names)):
                if key != now:
                    now, before = key, b""
                done.append((*key, bucket, before))
                before = pickle.dumps(fold.join(pickle.loads(before), pickle.loads(own))) if before else own
            yield parts_of(done)

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, True
        for batch in batches:
            starts = batch.column("_part")
            rows = batch.filter(starts.is_null())
            value_of, results = iter(values(rows)), []
            for start in starts.to_pylist():
                if start is not None:  # stands before the rows of its key and bucket
                    last, first = pickle.loads(start) if start else None, not start
                    continue
                x = fold.lift(next(value_of))
                last, first = x if first else fold.join(last, x), False
                results.append(fold.result(last))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), pa.array(results, out_type)], out_schema.names)

    totals = base.repartition(*part).sortWithinPartitions(*part, order).mapInArrow(total, part_schema)
    before = totals.repartition(*keys).sortWithinPartitions(*part).mapInArrow(earlier, part_schema)
    rows = base.unionByName(before, allowMissingColumns=True).repartition(*part)
    return rows.sortWithinPartitions(*part, F.col("_part").isNull(), order).mapInArrow(folded, out_schema)


def latest_changelog(df: DataFrame, keys: list[str], order: str, group: Column, amount: Column, name: str,
                     buckets: int | None = None) -> DataFrame:
    """Retract changelog of a sum over the latest row of every key, by group.

    Each row replaces its key's row before it: ``amount`` moves into ``group`` and
    the earlier amount out of its group.  With an amount of 1 this counts keys.
    Returns ``order``, ``group``, ``is_add`` and ``name``: ``(false, old)`` unless
    the group had no keys, then ``(true, new)`` unless it has none now.  Rows that
    change no sum emit nothing.
    """
    now = df.select(*keys, order, group.alias("group"), amount.alias("amount"))
    seen = running(now, keys, [order], [Running("old", "prev", F.struct("group", "amount"))], buckets)
    enters = F.struct("group", "amount", F.lit(1).alias("keys"))
    leaves = F.struct(F.col("old.group").alias("group"), (-F.col("old.amount")).alias("amount"), F.lit(-1).alias("keys"))
    stays = F.struct("group", (F.col("amount") - F.col("old.amount")).alias("amount"), F.lit(0).alias("keys"))
    moves = F.when(F.col("old").isNull(), F.array(enters)).when(F.col("old.group") == F.col("group"), F.array(stays)).otherwise(F.array(leaves, enters))
    moved = seen.select(order, F.explode(moves).alias("m")).select(order, "m.*").where("amount <> 0 OR keys <> 0")
    sums = running(moved, ["group"], [order], [Running("sum", "sum", F.col("amount")), Running("members", "sum", F.col("keys"))],
                   buckets, bucket_source=df)
    old, before = F.col("sum") - F.col("amount"), F.col("members") - F.col("keys")
    retract = F.when(before > 0, F.struct(F.lit(False).alias("is_add"), old.alias("v")))
    add = F.when(F.col("members") > 0, F.struct(F.lit(True).alias("is_add"), F.col("sum").alias("v")))
    changed = sums.where((F.col("amount") != 0) | (before == 0) | (F.col("members") == 0))
    return changed.select(order, "group", F.explode(F.array_compact(F.array(retract, add))).alias("c")).select(order, "group", "c.is_add", F.col("c.v").alias(name))
