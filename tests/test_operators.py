"""Operators on small hand-built inputs, including the boundary cases."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.operators import alerts, rolling, routing, scan


def readings(spark, rows):
    """Rows of (seq, ts, temp) for one sensor, or (seq, sensor_id, ts, temp)."""
    if len(rows[0]) == 3:
        rows = [(s, "s", t, v) for s, t, v in rows]
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temp double")


def test_filter_range_bounds_are_strict(spark):
    df = readings(spark, [(1, 0, 0.0), (2, 0, 0.01), (3, 0, 99.99), (4, 0, 100.0), (5, 0, float("nan"))])
    assert sorted(r.temp for r in routing.filter_range(df).collect()) == [0.01, 99.99]


def test_tag_high_low_threshold(spark):
    df = readings(spark, [(1, 0, 30.0), (2, 0, 30.01)])
    got = {r.temp: r.tag for r in routing.tag_high_low(df).collect()}
    assert got == {30.0: "low", 30.01: "high"}
    assert [r.temp for r in routing.tag_high_low(df, tags=("high",)).collect()] == [30.01]


def test_rolling_max_by_keeps_earliest_on_ties(spark):
    df = readings(spark, [(1, 1, 5.0), (2, 2, 5.0), (3, 3, 7.0), (4, 4, 6.0)])
    out = rolling.rolling_max_by(df, ["sensor_id"], "seq", "temp", ["ts"], buckets=2).orderBy("seq").collect()
    assert [(r.best_ts, r.best_temp) for r in out] == [(1, 5.0), (1, 5.0), (3, 7.0), (3, 7.0)]


def test_rolling_min(spark):
    df = readings(spark, [(1, 9, 5.0), (2, 2, 7.0), (3, 3, 4.0)])
    out = rolling.rolling_min(df, ["sensor_id"], ["seq"], buckets=3).orderBy("seq").collect()
    assert [(r.ts, r.min_temp) for r in out] == [(9, 5.0), (2, 5.0), (3, 4.0)]


def test_rounded_mean_rounds_half_up(spark):
    df = readings(spark, [(1, 0, -0.13), (2, 0, -0.12), (3, 0, 27.71)]).withColumn(
        "sensor_id", F.when(F.col("seq") < 3, "neg").otherwise("pos"))
    df = df.unionByName(readings(spark, [(4, 0, 27.72)]).withColumn("sensor_id", F.lit("pos")))
    got = {r.sensor_id: r.avg_temp for r in rolling.group_rounded_avg(df, ["sensor_id"]).collect()}
    assert got == {"neg": -0.12, "pos": 27.72}


def test_avg_changelog(spark):
    df = readings(spark, [(1, 0, 10.0), (2, 0, 10.0), (3, 0, 40.0)])
    out = rolling.avg_changelog(df, ["sensor_id"], ["seq"], buckets=2).orderBy("seq", "is_add").collect()
    assert [(r.seq, r.is_add, r.avg_temp) for r in out] == [(1, True, 10.0), (3, False, 10.0), (3, True, 20.0)]


def test_count_changelog(spark):
    df = readings(spark, [(1, 0, 1.0), (2, 0, 1.0)])
    out = rolling.count_changelog(df, ["sensor_id"], ["seq"]).orderBy("seq", "is_add").collect()
    assert [(r.seq, r.is_add, r.cnt) for r in out] == [(1, True, 1), (2, False, 1), (2, True, 2)]


def test_jump_alert(spark):
    df = readings(spark, [(1, 0, 20.0), (2, 0, 30.0), (3, 0, 40.5), (4, 0, 30.0)])
    out = alerts.jump_alert(df, ["sensor_id"], ["seq"], buckets=2).orderBy("seq").collect()
    assert [(r.last_temp, r.temp) for r in out] == [(30.0, 40.5), (40.5, 30.0)]


def test_timer_events_fire_once_per_time(spark):
    df = readings(spark, [(1, 0, 1.0), (2, 0, 1.0), (3, 1000, 1.0)])
    out = alerts.timer_events(df, ["sensor_id"], "ts", 5000).collect()
    assert sorted((r.at_ts, r.value) for r in out) == [(0, 1), (0, 1), (1000, 1), (5000, 10), (6000, 10)]


def test_late_audit(spark):
    df = readings(spark, [(1, 5000, 1.0), (2, 4500, 1.0), (3, 3999, 1.0), (4, 6000, 1.0), (5, 4000, 1.0)])
    out = alerts.late_audit(df, buckets=2).orderBy("seq").collect()
    assert [(r.seq, r.watermark, r.lag_ms) for r in out] == [(3, 4000, 1001), (5, 5000, 2000)]


RISING_CASES = [
    ([(0, 20), (1000, 21), (5000, 21), (9000, 22)], [11000]),
    ([(0, 20), (1000, 21), (5000, 20.5)], []),
    ([(0, 20), (1000, 21), (12000, 22)], [11000, 22000]),
    ([(0, 20), (1000, 21), (11000, 19)], [11000]),
]


def test_rising_alert_cases(spark):
    for case, want in RISING_CASES:
        df = readings(spark, [(i + 1, t, float(v)) for i, (t, v) in enumerate(case)])
        got = sorted(r.alert_ts for r in alerts.rising_alert(df, ["sensor_id"], ["ts", "seq"], buckets=2).collect())
        assert got == want, case


def rising_model(rows, interval):
    """Python model: the per-key state machine over rows in (ts, seq) order."""
    out, last, deadline = [], None, None
    for ts, _, temp in sorted(rows):
        if deadline is not None and deadline <= ts:
            out.append(deadline)
            deadline = None
        if last is not None:
            if temp > last and deadline is None:
                deadline = ts + interval
            elif temp < last:
                deadline = None
        last = temp
    if deadline is not None:
        out.append(deadline)
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 4)), min_size=1, max_size=40),
       st.sampled_from([1, 3, 8]))
def test_rising_alert_matches_model(spark, steps, buckets):
    rows = [(t * 1000, i + 1, float(v)) for i, (t, v) in enumerate(steps)]
    df = readings(spark, [(s, t, v) for t, s, v in rows])
    got = sorted(r.alert_ts for r in alerts.rising_alert(df, ["sensor_id"], ["ts", "seq"], interval=10_000,
                                                         buckets=buckets).collect())
    assert got == sorted(rising_model(rows, 10_000))


def test_rising_alert_on_one_long_run(spark):
    rows = [(i * 700, i + 1, i / 100) for i in range(5000)]
    df = readings(spark, [(s, t, v) for t, s, v in rows])
    got = sorted(r.alert_ts for r in alerts.rising_alert(df, ["sensor_id"], ["ts", "seq"], buckets=4).collect())
    assert got == sorted(rising_model(rows, 10_000))


def test_connect_map_shapes(spark):
    df = readings(spark, [(1, 0, 35.0), (2, 0, 20.0)])
    b = routing.split_branches(df)
    out = routing.connect_map(b["high"], b["low"],
                              lambda h: h.select("seq", "temp", F.lit("high temp warning").alias("status")),
                              lambda lo: lo.select("seq", F.lit("temp normal").alias("status")))
    assert sorted((r.seq, r.temp, r.status) for r in out.collect()) == [
        (1, 35.0, "high temp warning"), (2, None, "temp normal")]


def test_key_partition_colocates_keys(spark, sf01):
    df = spark.read.parquet(f"{sf01}/reading_log.parquet")
    parts = routing.key_partition(df, ["sensor_id"], 6).select("sensor_id", F.spark_partition_id().alias("p"))
    assert parts.groupBy("sensor_id").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    assert parts.count() == df.count()


def test_random_shuffle_is_even_and_repeatable(spark, sf01):
    df = spark.read.parquet(f"{sf01}/reading_log.parquet")
    a = routing.random_shuffle(df, 7, partitions=8).select("seq", F.spark_partition_id().alias("p"))
    b = routing.random_shuffle(df, 7, partitions=8).select("seq", F.spark_partition_id().alias("p"))
    assert a.exceptAll(b).count() == 0
    sizes = [r["count"] for r in a.groupBy("p").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_task_index_runs_setup_and_teardown(spark, tmp_dir):
    import os

    df = spark.range(100).withColumn("k", F.col("id") % 3).repartition(3)

    def setup(i):
        return open(os.path.join(tmp_dir, f"task-{i}-{os.getpid()}-{id(object())}"), "w")

    def teardown(fh):
        fh.write("closed")
        fh.close()

    out = routing.map_with_task_index(df, ["id", "k"], setup, teardown).collect()
    assert sorted(r.id for r in out) == list(range(100))
    assert {r.task_index for r in out} <= {0, 1, 2}
    files = os.listdir(tmp_dir)
    assert files and all(open(os.path.join(tmp_dir, f)).read() == "closed" for f in files)


def test_deleted_timers_do_not_fire(spark):
    df = readings(spark, [(1, 0, 1.0), (2, 1000, 1.0)])
    deleted = spark.createDataFrame([("s", 5000)], "sensor_id string, at_ts long")
    out = alerts.timer_events(df, ["sensor_id"], "ts", 5000, deleted=deleted).collect()
    assert sorted((r.at_ts, r.value) for r in out) == [(0, 1), (1000, 1), (6000, 10)]


def test_random_walk_is_repeatable_and_walks(spark):
    from sensorflow.sources.generate import random_walk

    a = random_walk(spark, sensors=4, steps=50, seed=3)
    b = random_walk(spark, sensors=4, steps=50, seed=3).repartition(5)
    assert a.count() == 200 and a.exceptAll(b).count() == 0
    rows = sorted((r.sensor_id, r.ts, r.temp) for r in a.collect())
    steps = [t2 - t1 for (s1, _, t1), (s2, _, t2) in zip(rows, rows[1:]) if s1 == s2]
    mean = sum(steps) / len(steps)
    var = sum((x - mean) ** 2 for x in steps) / len(steps)
    assert abs(mean) < 0.5 and 0.6 < var < 1.5
