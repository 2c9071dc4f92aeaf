"""Streams: the same rows however the input is cut into micro-batches, and no
loss or repeat across stops and restarts."""

import glob

import compare
from pyspark.sql import functions as F

from sensorflow.plans import readings, streams, text, topic
from sensorflow.sources.tables import READING_LOG_SCHEMA
from sensorflow.streaming import runner
from sensorflow.streaming.runner import StreamOutput


def split_table(spark, src_dir, dst_dir, table, order_col, parts):
    """Land a table as several files, oldest first, so a file stream reads
    them in order."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(f"{dst_dir}/{table}.parquet")
    return dst_dir


def test_jump_alert_stream_matches_batch_across_batch_cuts(spark, sf01, tmp_dir):
    data = split_table(spark, sf01, tmp_dir, "reading_log", "seq", 4)
    got = streams.temp_jump_alert(spark, data, max_files_per_trigger=1)
    cols, a = compare.spark_rows(got)
    b = compare.duck_rows(compare.duck(sf01), readings.TEMP_JUMP_ALERT_SQL, cols)
    assert a == b


def test_word_count_streams_match_batch_across_batch_cuts(spark, sf01, tmp_dir):
    data = split_table(spark, sf01, tmp_dir, "text_lines", "line_id", 3)
    con = compare.duck(sf01)
    cols, a = compare.spark_rows(streams.stream_word_count(spark, data, max_files_per_trigger=1))
    assert a == compare.duck_rows(con, text.STREAM_WORD_COUNT_SQL, cols)
    cols, a = compare.spark_rows(streams.word_count_table_stream(spark, data, max_files_per_trigger=1))
    assert a == compare.duck_rows(con, text.WORD_COUNT_FILE_SQL, cols)


def test_ingest_resumes_without_loss_or_repeats(spark, sf01, tmp_dir):
    src = spark.read.parquet(f"{sf01}/reading_log.parquet")
    cut = src.approxQuantile("seq", [0.5], 0.0)[0]
    data = f"{tmp_dir}/data"
    src.where(F.col("seq") <= cut).write.parquet(f"{data}/reading_log.parquet")
    out = StreamOutput(f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    first = streams.checkpointed_reading_ingest(spark, data, out).count()
    src.where(F.col("seq") > cut).write.mode("append").parquet(f"{data}/reading_log.parquet")
    again = streams.checkpointed_reading_ingest(spark, data, out)
    assert first == src.where(F.col("seq") <= cut).count()
    assert again.count() == src.count()
    assert again.exceptAll(src).count() == 0 and src.exceptAll(again).count() == 0


def test_ingest_commits_bounded_micro_batches(spark, sf01, tmp_dir):
    data = split_table(spark, sf01, tmp_dir, "reading_log", "seq", 3)
    out = StreamOutput(f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    got = streams.checkpointed_reading_ingest(spark, data, out, max_bytes_per_trigger=1)
    assert got.count() == spark.read.parquet(f"{sf01}/reading_log.parquet").count()
    assert len(glob.glob(f"{tmp_dir}/checkpoint/commits/[0-9]*")) >= 3


def test_shard_counts_continue_after_restart(spark, sf01, tmp_dir):
    src = spark.read.parquet(f"{sf01}/reading_log.parquet")
    cut = src.approxQuantile("seq", [0.4], 0.0)[0]
    data = f"{tmp_dir}/data"
    src.where(F.col("seq") <= cut).write.parquet(f"{data}/reading_log.parquet")
    out = StreamOutput(f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    streams.shard_running_count(spark, data, out=out)
    src.where(F.col("seq") > cut).write.mode("append").parquet(f"{data}/reading_log.parquet")
    cols, a = compare.spark_rows(streams.shard_running_count(spark, data, out=out))
    assert a == compare.duck_rows(compare.duck(sf01), readings.SHARD_RUNNING_COUNT_SQL, cols)


def test_topic_ingest_counts_each_record_once(spark, sf01, tmp_dir):
    data = split_table(spark, sf01, tmp_dir, "sensor_messages", "msg_offset", 3)
    out = StreamOutput(f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    got = streams.ingest_topic_readings(spark, data, out, max_files_per_trigger=1)
    cols, a = compare.spark_rows(got)
    con = compare.duck(sf01)
    assert a == compare.duck_rows(con, topic.GOOD_SQL, cols)
    rejects = streams.ingested_rejects(spark, out)
    distinct = con.sql("SELECT count(*) FROM (SELECT DISTINCT msg_partition, msg_offset FROM sensor_messages)")
    assert len(a) + rejects.count() == distinct.fetchall()[0][0]


def test_rolling_streams_match_batch_across_batch_cuts(spark, sf01, tmp_dir):
    data = split_table(spark, sf01, tmp_dir, "reading_log", "seq", 3)
    con = compare.duck(sf01)
    for job, sql in [(streams.rolling_min_reduce_stream, readings.ROLLING_MIN_REDUCE_SQL),
                     (streams.max_temp_reading_stream, readings.MAX_TEMP_READING_BY_SENSOR_SQL),
                     (streams.keyed_running_count_stream, readings.KEYED_RUNNING_COUNT_SQL),
                     (streams.count_changelog_stream, readings.COUNT_CHANGELOG_SQL),
                     (streams.avg_temp_changelog_stream, readings.AVG_TEMP_CHANGELOG_SQL),
                     (streams.count_window_min_stream, readings.COUNT_WINDOW_MIN_SQL)]:
        cols, a = compare.spark_rows(job(spark, data, max_files_per_trigger=1))
        assert a == compare.duck_rows(con, sql, cols), job.__name__


def save_readings(spark, folder, seconds, mode="error", first=0):
    """One file of readings of a single sensor, which arrive in the order of ``seconds``."""
    rows = [(first + i, "a", s * 1000, float(s), None) for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, READING_LOG_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/reading_log.parquet")


def test_readings_behind_the_watermark_are_dropped(spark, tmp_dir):
    save_readings(spark, tmp_dir, [1, 17, 2, 3, 40])
    got = streams.watermark_tumbling_max(spark, tmp_dir, rows_per_batch=1).collect()
    assert sorted((r.window_start, r.max_temp) for r in got) == [(0, 2.0), (15000, 17.0)]
    out = StreamOutput(f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    got = streams.over_two_rows_stream(spark, tmp_dir, out, rows_per_batch=1).collect()
    assert sorted((r.ts, r.cnt, r.avg_temp) for r in got) == [(1000, 1, 1.0), (2000, 2, 1.5), (17000, 3, 20 / 3), (40000, 3, 59 / 3)]
    save_readings(spark, tmp_dir, [41, 41, 4], "append", 5)
    got = streams.over_two_rows_stream(spark, tmp_dir, out, rows_per_batch=1).collect()
    assert sorted(r.ts for r in got) == [1000, 2000, 17000, 40000, 41000, 41000]


def test_wall_clock_timers_over_many_micro_batches(spark, tmp_dir):
    save_readings(spark, tmp_dir, [1, 2, 3, 4])
    got = streams.processing_time_keyed_timers(spark, tmp_dir, delay_ms=500, rows_per_batch=2).collect()
    assert sorted(r.seq for r in got if r.value == 1) == [0, 1, 2, 3]
    assert sum(r.value == 10 for r in got) == 2
    got = streams.processing_time_rising_alert(spark, tmp_dir, interval_ms=500, rows_per_batch=4).collect()
    assert [r.sensor_id for r in got] == ["a"]


def test_timers_fire_when_micro_batches_leave_no_pause(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(runner, "COMMIT_INTERVAL", "0 seconds")
    save_readings(spark, tmp_dir, [1, 2, 3])
    got = streams.processing_time_keyed_timers(spark, tmp_dir, delay_ms=500).collect()
    assert sorted(r.value for r in got) == [1, 1, 1, 10]
    got = streams.processing_time_rising_alert(spark, tmp_dir, interval_ms=500).collect()
    assert [r.sensor_id for r in got] == ["a"]
