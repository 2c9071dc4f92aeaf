"""Running streaming queries to a checkpointed sink.

Every streaming job writes to a folder with a checkpoint beside it.  The file
sink commits each micro-batch atomically through its metadata log, so a
query that stops and restarts from the same checkpoint neither loses nor
repeats rows, and readers only see committed batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorflow.session import default_parallelism, scratch_path

# Progress is committed about every second, as a 1,000 ms checkpoint interval.
COMMIT_INTERVAL = "1 second"


@dataclass
class StreamOutput:
    """Where a streaming job writes: the output folder and its checkpoint."""

    path: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamOutput":
        root = scratch_path(spark, name)
        return cls(f"{root}/out", f"{root}/checkpoint")


def start_file_sink(df: DataFrame, out: StreamOutput, fmt: str = "parquet", available_now: bool = True,
                    query_name: str | None = None, partition_by: list[str] | None = None,
                    small_batches: bool = False) -> StreamingQuery:
    """Start an append-mode file sink.  ``available_now`` reads everything
    there is and stops; otherwise a micro-batch runs every second.  With
    ``small_batches`` a new stream keeps its state in no more partitions than
    there are cores, as each costs every micro-batch a task and a commit."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", out.checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=COMMIT_INTERVAL)
    if not small_batches:
        return writer.start(out.path)
    conf, partitions = df.sparkSession.conf, default_parallelism(df.sparkSession)
    # A stream takes a copy of the settings when it starts.
    conf.set("spark.sql.shuffle.partitions", min(partitions, df.sparkSession.sparkContext.defaultParallelism))
    try:
        return writer.start(out.path)
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch.  Handlers must be
    idempotent per ``batch_id``: a batch replayed after a failure rewrites
    the same output."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=COMMIT_INTERVAL)
    return writer.start()


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish, then stop it.  A failure
    inside the query is raised here, and so is a query that has not finished
    within ``timeout_s`` seconds: its output would be incomplete."""
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"the stream has not read all its input within {timeout_s} s")
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_to_files(df: DataFrame, out: StreamOutput, fmt: str = "parquet", timeout_s: float | None = None,
                 small_batches: bool = False) -> DataFrame:
    """Run a stream over all available input into ``out`` and return the
    committed output as a batch DataFrame."""
    await_done(start_file_sink(df, out, fmt, small_batches=small_batches), timeout_s)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(out.path)


def run_every_second(df: DataFrame, out: StreamOutput) -> DataFrame:
    """As :func:`run_to_files`, with a micro-batch about every second instead
    of one after the other."""
    query = start_file_sink(df, out, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return df.sparkSession.read.schema(df.schema).parquet(out.path)


def run_until_timers_fire(df: DataFrame, out: StreamOutput, wait_s: float, fmt: str = "parquet",
                          timeout_s: float = 180.0) -> DataFrame:
    """Run a stream with wall-clock timers: a micro-batch every second, or one
    after the other if they take longer, until one has finished that began
    ``wait_s`` seconds after the input was drained (so timers set by the last
    rows have fired), and return the committed output.  Raises if no
    micro-batch makes progress for ``timeout_s`` seconds before that."""
    import time

    query = start_file_sink(df, out, fmt, available_now=False, small_batches=True)
    done = False
    try:
        start = time.monotonic()
        drained_at = seen = None
        while query.isActive and not done and time.monotonic() - start < timeout_s:
            time.sleep(0.5)
            last = query.lastProgress
            if last is None or last["timestamp"] == seen:
                continue
            seen, began = last["timestamp"], datetime.fromisoformat(last["timestamp"])
            idle = all(s["startOffset"] == s["endOffset"] for s in last["sources"])
            if drained_at is None and idle and any(p["numInputRows"] > 0 for p in query.recentProgress):
                drained_at = began
            if drained_at or not idle:
                start = time.monotonic()
            done = drained_at is not None and (began - drained_at).total_seconds() > wait_s
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    if not done:
        raise TimeoutError(f"the stream's timers have not all fired within {timeout_s} s")
    return df.sparkSession.read.format(fmt).load(out.path)


def has_batches(spark: SparkSession, root: str) -> bool:
    """Whether any micro-batch has written a folder under ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"
