"""Monitoring and live jobs on hand-built readings, across restarts and under many bucket counts."""

import math

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.tables import Phrases
from sensorflow.operators import aggregates, folds, history
from sensorflow.plans import live, monitoring, text
from sensorflow.sources.tables import MESSAGE_SCHEMA, READING_LOG_SCHEMA
from sensorflow.streaming.runner import StreamOutput


def land(spark, folder, rows, table="reading_log", schema=READING_LOG_SCHEMA):
    """Add made-up rows as a file of a landed table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    return folder


def readings(spark, folder, rows):
    """Rows of ``(sensor_id, ts, temp)`` in arrival order."""
    return land(spark, folder, [(i, s, t, x, None) for i, (s, t, x) in enumerate(rows)])


def found(df):
    return {tuple(r) for r in df.collect()}


def test_own_aggregates(spark, tmp_dir):
    data = readings(spark, tmp_dir, [("a", 1, 20.0), ("a", 2, 30.0), ("b", 1, 7.0), ("b", 2, 7.0), ("c", 1, -3.0), (None, 1, 5.0), ("b", 3, None)])
    assert {r.sensor_id: round(r.kinetic_temp, 4) for r in monitoring.user_aggregate_sql(spark, data).collect()} == {"a": 26.2599, "b": 7.0}
    spread = aggregates.UserAggregate(start=(math.inf, -math.inf), step=lambda s, x: (min(s[0], x), max(s[1], x)),
                                      merge=lambda a, b: (min(a[0], b[0]), max(a[1], b[1])), result=lambda s: s[1] - s[0])
    values = aggregates.UserAggregate(start=(), step=lambda s, x: (*s, str(x)), result=lambda s: " ".join(sorted(s)), returns="string")
    for own, want in ((spread, {("a", 10.0), ("b", 0.0)}), (values, {("a", "20.0 30.0"), ("b", "7.0 7.0")})):
        assert found(monitoring.user_aggregate_sql(spark, data, own, "own", "x")) == found(monitoring.user_aggregate(spark, data, own, "x")) == want
    # A plain call of the registered name works too, with the whole group in one task.
    monitoring.user_aggregate_sql(spark, data, spread, "spread")
    assert found(spark.sql("SELECT sensor_id, spread(temp) FROM readings GROUP BY sensor_id")) == {("a", 10.0), ("b", 0.0)}


def test_unusual_temperatures_are_decided_exactly(spark, tmp_dir):
    rows = [("a", t, 20.1) for t in range(10)] + [("a", 10, 20.1), ("a", 10, 20.11), ("a", 3_600_010, 50.0), ("b", 5, 1.0), ("b", 9, 99.0)]
    data = readings(spark, tmp_dir, rows)
    want = {(11, "a", 10, 20.11, 10)}
    for buckets in (None, 1, 7):
        assert {tuple(r)[:5] for r in monitoring.unusual_temp_alert(spark, data, buckets=buckets).collect()} == want
    # The hour before 3,600,010 begins at 10 and holds two readings.
    assert {tuple(r)[:5] for r in monitoring.unusual_temp_alert(spark, data, least=2).collect()} >= {(12, "a", 3_600_010, 50.0, 2)}


def test_silences(spark, tmp_dir):
    data = readings(spark, tmp_dir, [("a", 119_999, None), ("a", 0, 1.0), ("a", 59_999, float("nan")), ("a", 0, 1.0), ("b", -70_000, 1.0), ("b", 0, 1.0)])
    assert found(monitoring.silent_sensor_alert(spark, data)) == {
        ("a", 59_999, 119_999, 119_999), ("a", 119_999, 179_999, None), ("b", -70_000, -10_000, 0), ("b", 0, 60_000, None)}


def test_minute_series(spark, tmp_dir):
    data = readings(spark, tmp_dir, [("a", 125_000, 7.0), ("a", 1000, 5.0), ("a", 2000, 6.0), ("a", 2000, 6.5), ("far", 0, 1.0), ("far", 60_000 * 100_000, 2.0)])
    series = monitoring.minute_temp_series(spark, data)
    assert found(series.where("sensor_id = 'a'")) == {("a", 0, 3, 6.5), ("a", 60_000, 0, 6.5), ("a", 120_000, 1, 7.0)}
    far = series.where("sensor_id = 'far'").agg(F.count("*"), F.countDistinct("minute_start"), F.sum("readings"), F.sum("temp")).first()
    assert tuple(far) == (100_001, 100_001, 2, 100_002.0)


def test_clean_readings(spark, tmp_dir):
    rows = [(" Sensor-1 ", 5, 20.0), ("sensor_1", 5, 20.0), ("sensor_1", 6, 20.0), ("x", 1, 100.0), ("  ", 1, 5.0), (None, 1, 5.0), ("x", None, 5.0), ("x", 1, float("nan"))]
    data, out = readings(spark, f"{tmp_dir}/in", rows), f"{tmp_dir}/out"
    assert {r[:4] for r in found(monitoring.clean_readings_table(spark, data, out))} == {(0, "sensor_1", 5, 20.0), (2, "sensor_1", 6, 20.0)}
    assert found(spark.read.parquet(f"{out}/counts")) == {(2, 1, 5)}
    assert {(r.seq, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()} == {
        (3, "temperature out of range"), (4, "empty id"), (5, "no id"), (6, "no time"), (7, "no temperature")}
    # Cleaning the clean table changes nothing.
    spark.read.parquet(f"{out}/readings").write.parquet(f"{tmp_dir}/again/reading_log.parquet")
    assert monitoring.clean_readings_table(spark, f"{tmp_dir}/again").count() == 2


def test_board_across_restarts_and_replays(spark, sf01, tmp_dir):
    records = spark.read.parquet(f"{sf01}/sensor_messages.parquet")
    cut = records.approxQuantile("msg_offset", [0.5], 0.0)[0]
    data, out = f"{tmp_dir}/data", StreamOutput(f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    records.where(F.col("msg_offset") <= cut).write.mode("append").parquet(f"{data}/sensor_messages.parquet")
    live.topic_sensor_board(spark, data, out=out)
    records.where(F.col("msg_offset") > cut - 50).write.mode("append").parquet(f"{data}/sensor_messages.parquet")  # some come again
    board = live.topic_sensor_board(spark, data, out=out)
    assert found(board) == found(live.topic_sensor_board(spark, sf01)) == found(live.topic_sensor_board(spark, data, out=out))
    sent = spark.read.parquet(f"{out.path}/topics/sensor_jumps")
    assert sent.count() == sent.select("msg_partition", "msg_offset").distinct().count() >= board.agg(F.sum("jumps")).first()[0]
    assert spark.read.parquet(f"{out.path}/rejects").select("msg_partition", "msg_offset").distinct().count() + board.agg(F.sum("readings")).first()[0] == \
        records.select("msg_partition", "msg_offset").distinct().count()
    with pytest.raises(ValueError):
        live.topic_sensor_board(spark, data, alert_topic="sensor")


def test_board_without_records(spark, tmp_dir):
    assert live.topic_sensor_board(spark, land(spark, tmp_dir, [], "sensor_messages", MESSAGE_SCHEMA)).collect() == []


def test_recent_temperatures_across_restarts(spark, tmp_dir):
    out = StreamOutput(f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    data = readings(spark, f"{tmp_dir}/in", [("a", 1, 20.0), ("a", 2, 90.0)])
    live.spike_filtered_temps(spark, data, out=out)
    land(spark, data, [(7, "a", 3, 21.0, None)])
    assert {(r.seq, tuple(r.recent_temps), r.median_temp) for r in live.spike_filtered_temps(spark, data, out=out).collect()} == {
        (0, (20.0,), 20.0), (1, (20.0, 90.0), 55.0), (7, (20.0, 90.0, 21.0), 21.0)}


def test_status_changelog(spark, tmp_dir):
    data = readings(spark, tmp_dir, [("a", 1, 40.0), ("b", 1, 20.0), ("a", 2, 10.0), ("a", 3, 12.0)])
    for buckets in (None, 1, 5):
        assert found(live.fleet_status_changelog(spark, data, buckets=buckets)) == {
            (0, "high", True, 1), (1, "low", True, 1), (2, "high", False, 1), (2, "low", False, 1), (2, "low", True, 2)}
    sums = live.fleet_status_changelog(spark, data, "round(temp)", "total")
    assert found(sums) == {(0, "high", True, 40), (1, "low", True, 20), (2, "high", False, 40), (2, "low", False, 20), (2, "low", True, 30),
                           (3, "low", False, 30), (3, "low", True, 32)}


def test_own_folds(spark, tmp_dir):
    data = readings(spark, tmp_dir, [("a", 1, 20.0), ("b", 1, 5.0), ("a", 2, 30.0), ("a", 3, 10.0)])
    longest = folds.UserFold(lift=lambda x: [x], join=lambda a, b: a + b, result=lambda part: "-".join(f"{x:.0f}" for x in part), returns="string")
    for buckets in (None, 1, 3):
        smooth = {r.seq: r.smoothed_temp for r in live.user_fold_smoothing(spark, data, buckets=buckets).collect()}
        assert smooth == pytest.approx({0: 20, 1: 5, 2: 21, 3: 19.9})
        assert {r.x for r in live.user_fold_smoothing(spark, data, longest, "x", buckets).collect()} == {"20", "5", "20-30", "20-30-10"}


def test_folds_of_many_keys_share_their_tasks(spark):
    rows = [(2**60 + i, f"k{i % 50}", float(i)) for i in range(500)]
    total = folds.UserFold(lift=lambda x: x, join=lambda a, b: a + b, result=lambda part: part)
    df = spark.createDataFrame(rows, "seq BIGINT, k STRING, x DOUBLE")
    got = folds.running_fold(df, ["k"], "seq", "x", total, "sum", buckets=7)
    assert "GroupsInPandas" not in got._jdf.queryExecution().executedPlan().toString()  # one call for each key and bucket
    want = [(seq, k, x, sum(y for other, j, y in rows if j == k and other <= seq)) for seq, k, x in rows]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_own_table_functions(spark, tmp_dir):
    lines = [(1, "f", 1, "  a a  a b "), (2, "f", 2, "b"), (3, "f", 3, "")]
    data = land(spark, tmp_dir, lines, "text_lines", "line_id BIGINT, file_name STRING, line_no INT, value STRING")
    assert found(text.phrase_count_sql(spark, data)) == {("a a", 2), ("a b", 1)}
    assert found(text.phrase_count_sql(spark, data, 3)) == {("a a a", 1), ("a a b", 1)}

    class LongWords:
        returns = "word STRING, size INT"

        def eval(self, line, length):
            yield from ((w, len(w)) for w in line.split() if len(w) >= length)

    assert found(text.phrase_count_sql(spark, data, 1, LongWords, "long_words")) == found(text.phrase_count(spark, data, 1, LongWords)) == {("a", 1, 3), ("b", 1, 2)}
    assert list(Phrases().eval(None, 2)) == []


def test_scans_hold_for_any_bucket_count(spark, sf01):
    df = spark.read.parquet(f"{sf01}/reading_log.parquet").where(monitoring.IN_RANGE).select("seq", "sensor_id", "ts", "temp")
    runs = [found(history.far_from_recent_mean(df, ["sensor_id"], "ts", "temp", 600_000, 2, 5, buckets).select("seq", "base_cnt")) for buckets in (1, 40)]
    assert runs[0] == runs[1] and runs[0]
