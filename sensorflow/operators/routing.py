"""Projection, filters, tagging, branching, unions and partitioning."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sensorflow.session import ship_package

HIGH, LOW = "high", "low"


def in_range(col: str = "temp", lo: float = 0.0, hi: float = 100.0) -> Column:
    """``lo < value < hi``, both bounds strict; null and NaN fail."""
    c = F.col(col)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > lo) & (c < hi), F.lit(False))


def filter_range(df: DataFrame, col: str = "temp", lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    return df.where(in_range(col, lo, hi))


def high_low_tag(col: str = "temp", threshold: float = 30.0) -> Column:
    """``'high'`` when the value exceeds the threshold, else ``'low'``."""
    return F.when(F.col(col) > threshold, F.lit(HIGH)).otherwise(F.lit(LOW))


def tag_high_low(df: DataFrame, col: str = "temp", threshold: float = 30.0,
                 tags: tuple[str, ...] = (HIGH, LOW), tag_col: str = "tag") -> DataFrame:
    """Tag rows high or low and keep the selected tags."""
    tagged = df.withColumn(tag_col, high_low_tag(col, threshold))
    if set(tags) >= {HIGH, LOW}:
        return tagged
    return tagged.where(F.col(tag_col).isin(list(tags)))


def split_branches(df: DataFrame, col: str = "temp", threshold: float = 30.0) -> dict[str, DataFrame]:
    """High, low and all branches of one input, as three lazy DataFrames."""
    return {
        HIGH: df.where(F.col(col) > threshold),
        LOW: df.where(~(F.col(col) > threshold)),
        "all": df,
    }


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of one schema by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect_map(high: DataFrame, low: DataFrame, high_map: Callable[[DataFrame], DataFrame],
                low_map: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map each side with its own function and merge them; columns a side
    lacks are null on its rows."""
    return high_map(high).unionByName(low_map(low), allowMissingColumns=True)


def side_output_tag(col: str = "temp", threshold: float = 30.0, side: str = "lowTemp") -> Column:
    return F.when(F.col(col) > threshold, F.lit("main")).otherwise(F.lit(side))


def write_side_outputs(df: DataFrame, path: str, branch_col: str = "branch",
                       fmt: str = "parquet") -> dict[str, str]:
    """Write every branch of a tagged DataFrame in one pass over the input.

    Rows land in ``<path>/<branch_col>=<branch>``, one folder per output, so
    the input is read once however many outputs there are.
    """
    df.write.mode("overwrite").partitionBy(branch_col).format(fmt).save(path)
    return {"root": path}


def key_partition(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by key: equal keys (nulls too) share a partition."""
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def random_shuffle(df: DataFrame, seed: int, order_col: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Spread rows evenly and independently of any key over partitions.

    The target partition is a hash of ``(seed, order_col)``, so a rerun with
    the same seed gives the same layout and a hot key is spread like any
    other rows.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, F.xxhash64(F.lit(seed), F.col(order_col)))


def start_task_clock(index: int) -> tuple[int, float]:
    """Setup that notes when a task began."""
    return index, time.monotonic()


def log_task_time(started: tuple[int, float]) -> None:
    """Teardown that logs how long the task took, on its executor."""
    index, since = started
    logging.getLogger("sensorflow").info("task %d took %.1f s", index, time.monotonic() - since)


def map_with_task_index(df: DataFrame, keep: list[str], setup: Callable[[int], object] | None = None,
                        teardown: Callable[[object], None] | None = None,
                        index_col: str = "task_index") -> DataFrame:
    """Tag every row with the index of the task that handled it.

    ``setup(task_index)`` runs once per task before its first row and
    ``teardown(resource)`` once after its last, also when the task fails.
    """
    schema = df.select(*keep).schema.add(index_col, IntegerType(), False)

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        resource = setup(index) if setup else None
        try:
            for pdf in batches:
                yield pdf.assign(**{index_col: index}).astype({index_col: "int32"})
        finally:
            if teardown:
                teardown(resource)

    ship_package(df.sparkSession)
    return df.select(*keep).mapInPandas(per_task, schema)
