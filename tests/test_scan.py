"""The bucketed keyed scan equals a plain window, however the order is cut."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorflow.operators.buckets import bucket_of
from sensorflow.operators.scan import Running, position, running, trailing


def _readings(spark, sf01):
    return spark.read.parquet(f"{sf01}/reading_log.parquet").where(
        "sensor_id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)")


def test_running_equals_window_under_many_buckets(spark, sf01):
    r = _readings(spark, sf01).select("seq", "sensor_id", "temp")
    specs = [Running("cnt", "sum", F.lit(1).cast("bigint")), Running("mn", "min", F.col("temp")),
             Running("prev", "prev", F.col("temp")), Running("ex", "sum", F.lit(1).cast("bigint"), inclusive=False),
             Running("best", "max", F.struct(F.col("temp"), -F.col("seq")))]
    w = Window.partitionBy("sensor_id").orderBy("seq")
    want = r.select("seq", F.row_number().over(w).alias("cnt"), F.min("temp").over(w).alias("mn"),
                    F.lag("temp").over(w).alias("prev"), (F.row_number().over(w) - 1).alias("ex"),
                    F.max(F.struct(F.col("temp"), -F.col("seq"))).over(w).alias("best"))
    for buckets in (1, 7, 37):
        got = running(r, ["sensor_id"], ["seq"], specs, buckets=buckets).select(
            "seq", "cnt", "mn", "prev", "ex", "best")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_trailing_frame_with_tiny_blocks(spark, sf01):
    r = _readings(spark, sf01).select("seq", "sensor_id", "ts", "temp")
    pos = position(r, ["sensor_id"], ["ts", "seq"], buckets=9, bucket_order=F.col("ts"))
    got = trailing(pos, ["sensor_id"], "pos", 3, {"c": ("count", F.col("temp")), "a": ("avg", F.col("temp"))},
                   block_rows=5).select("seq", "c", F.round("a", 9).alias("a"))
    w = Window.partitionBy("sensor_id").orderBy("ts", "seq").rowsBetween(-2, 0)
    want = r.select("seq", F.count("temp").over(w).alias("c"), F.round(F.avg("temp").over(w), 9).alias("a"))
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_bucket_search_is_monotone(spark):
    bounds = [1.0, 5.0, 5.5, 10.0]
    df = spark.createDataFrame([(float(x),) for x in range(-2, 14)], "x double")
    got = [r[0] for r in df.orderBy("x").select(bucket_of(F.col("x"), bounds)).collect()]
    assert got == sorted(got) and got[0] == 0 and got[-1] == 4
    assert dict(zip(range(-2, 14), got))[5] == 2


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-5, 5)),
                min_size=1, max_size=60),
       st.sampled_from([1, 2, 5, 11]))
def test_running_matches_python_model(spark, rows, buckets):
    data = [(i * 7 + 3, k, float(v)) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v double")
    got = {r.seq: (r.n, r.lo, r.p) for r in running(
        df, ["k"], ["seq"], [Running("n", "sum", F.lit(1).cast("bigint")), Running("lo", "min", F.col("v")),
                             Running("p", "prev", F.col("v"))], buckets=buckets).collect()}
    state = {}
    for seq, k, v in data:
        n, lo, p = state.get(k, (0, None, None))
        cur = (n + 1, v if lo is None else min(lo, v), p)
        assert got[seq] == cur
        state[k] = (n + 1, cur[1], v)
