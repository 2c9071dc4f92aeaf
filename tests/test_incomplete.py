"""Jobs return whole results or fail: time limits, unreadable input, missing
keys and empty input."""

import os

import pytest

from sensorflow.operators.scan import Running, running
from sensorflow.plans import readings, streams, topic
from sensorflow.sinks.jdbc import upsert_sql
from sensorflow.sources.tables import MESSAGE_SCHEMA
from sensorflow.sources.topic import from_kafka_frame
from sensorflow.streaming.runner import StreamOutput, run_to_files
from pyspark.sql import functions as F


def test_time_limit_raises(spark, sf01):
    slow = streams.readings_stream(spark, sf01, 1)
    with pytest.raises(TimeoutError):
        run_to_files(slow, StreamOutput.fresh(spark, "slow"), timeout_s=0.01)


def test_unreadable_output_raises(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/batch=0")
    # A file that is not Parquet, made up for the test.
    with open(f"{tmp_dir}/batch=0/part-0.parquet", "w") as f:
        f.write("broken")
    with pytest.raises(Exception):
        streams._landed(spark, tmp_dir, "a INT").collect()
    assert streams._landed(spark, f"{tmp_dir}/none", "a INT").collect() == []


def test_rows_without_a_key_stay(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "a")], "seq BIGINT, k STRING")
    out = running(df, ["k"], ["seq"], [Running("n", "sum", F.lit(1).cast("bigint"))], buckets=3)
    assert sorted((r.seq, r.k, r.n) for r in out.collect()) == [(1, "a", 1), (2, None, 1), (3, None, 2), (4, "a", 2)]


def test_stream_without_input_is_empty(spark, tmp_dir):
    for table in ("reading_log", "text_lines", "sensor_messages"):
        os.makedirs(f"{tmp_dir}/{table}.parquet")
    for job in (streams.stream_word_count, streams.temp_jump_alert, streams.count_window_min_stream,
                streams.avg_temp_changelog_stream, streams.checkpointed_reading_ingest, streams.topic_value_stream,
                streams.topic_jump_alert):
        assert job(spark, tmp_dir).collect() == [], job.__name__


def test_side_outputs_and_rejects_are_written(spark, sf01, tmp_dir):
    readings.side_output_high_low(spark, sf01, f"{tmp_dir}/sides")
    assert len([d for d in os.listdir(f"{tmp_dir}/sides") if d.startswith("branch=")]) == 2
    topic.parse_sensor_lines(spark, sf01, out_dir=f"{tmp_dir}/lines")
    bad = spark.read.parquet(f"{tmp_dir}/lines/ok=false")
    assert bad.count() == topic.reject_bad_lines(spark, sf01, f"{tmp_dir}/quarantine").count() > 0


def test_strict_parsing_fails_on_a_bad_line(spark, tmp_dir):
    # Made-up records, the second of them broken on purpose.
    rows = [(0, 0, None, "a", "a,1,2.5"), (0, 1, None, "a", "a,x,2.5")]
    spark.createDataFrame(rows[:1], MESSAGE_SCHEMA).write.parquet(f"{tmp_dir}/good/sensor_messages.parquet")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_dir}/bad/sensor_messages.parquet")
    assert [tuple(r) for r in topic.parse_sensor_lines(spark, f"{tmp_dir}/good", strict=True).collect()] == [(0, 0, "a", 1, 2.5)]
    with pytest.raises(Exception, match="bad reading line: a,x,2.5"):
        topic.parse_sensor_lines(spark, f"{tmp_dir}/bad", strict=True).collect()
    assert topic.parse_sensor_lines(spark, f"{tmp_dir}/bad").count() == 1


def test_live_topic_rows_become_records(spark):
    live = spark.createDataFrame([(bytearray(b"k"), bytearray(b"a,1,2.5"), "sensor", 3, 17, None), (None, None, "sensor", 3, 18, None)],
                                 "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    assert [tuple(r) for r in from_kafka_frame(live).collect()] == [(3, 17, None, "k", "a,1,2.5"), (3, 18, None, None, None)]


def test_upsert_statement_by_database():
    assert upsert_sql("jdbc:mysql://h/d", "t", "s", "id", "temp") == (
        "INSERT INTO t (id, temp) SELECT id, temp FROM s ON DUPLICATE KEY UPDATE temp = VALUES(temp)")
    assert "ON CONFLICT (id)" in upsert_sql("jdbc:postgresql://h/d", "t", "s", "id", "temp")
    assert upsert_sql("jdbc:h2:mem", "t", "s", "id", "temp").startswith("MERGE INTO t")
