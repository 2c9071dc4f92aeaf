"""Column expressions: Java-style split, line parsing, hash, lengths and number text."""

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.hashing import register_hash_function
from sensorflow.functions.parse import parse_line


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


# Message lines below are made up for the test, the bad ones deliberately corrupted.
@pytest.mark.parametrize("line, expected", [
    ("a,1,2.0,x", ("a", 1, 2.0)),
    ("sensor_1,1772409602806,24.59", ("sensor_1", 1772409602806, 24.59)),
    (" sensor_3,1772479424,29.12", (" sensor_3", 1772479424, 29.12)),
    ("s,1, 1.5e1 ", ("s", 1, 15.0)),
    ("s,+5,+21.5", ("s", 5, 21.5)),
    ("s,-5,.5", ("s", -5, 0.5)),
    (",1,2", ("", 1, 2.0)),
    ("s,1,2,,", ("s", 1, 2.0)),
    ("s,9223372036854775807,1", ("s", 9223372036854775807, 1.0)),
])
def test_parse_good_lines(spark, line, expected):
    row = one_col(spark, [line], parse_line)[0]
    assert row.ok and (row.sensor_id, row.ts, row.temp) == expected


@pytest.mark.parametrize("line", [
    None, "", "a,1", "a,,2.0", "a,x,2.0", "s,1,NaN", "s,1,Infinity", "s,1,-", "s,17724x,1",
    "s,1.0,2", "s, 1,2", "s,1,abc", "s,1,1e999", "s,9223372036854775808,1", "s,1,2d",
    "SensorReading(id=s, ts=1, temp=2.0)", "s,12345678901234567890,1", "s,1,0x10",
])
def test_parse_bad_lines(spark, line):
    row = one_col(spark, [line], parse_line)[0]
    assert not row.ok and row.sensor_id is None and row.ts is None and row.temp is None


def test_hash_function_in_sql(spark):
    name = register_hash_function(spark, "hash_code_t", 21)
    df = spark.createDataFrame([("",), ("sensor_10",), ("a\U0001F600",)], "s string")
    df.createOrReplaceTempView("hash_case")
    got = [r[0] for r in spark.sql(f"SELECT {name}(s) FROM hash_case").collect()]
    assert got == [0, 1298146324, 39188436]


def test_split_table_function_in_lateral_sql(spark):
    from sensorflow.plans.readings import register_split_function

    name = register_split_function(spark, "split_parts_t", "_")
    df = spark.createDataFrame([(1, "a\U0001F600_b_"), (2, ""), (3, "___"), (4, "_a"), (5, "x")], "k int, s string")
    df.createOrReplaceTempView("split_case")
    got = sorted(tuple(r) for r in spark.sql(
        f"SELECT c.k, t.pos, t.word, t.length FROM split_case c, LATERAL {name}(c.s) t").collect())
    assert got == [(1, 0, "a\U0001F600", 3), (1, 1, "b", 1), (2, 0, "", 0), (4, 0, "", 0), (4, 1, "a", 1),
                   (5, 0, "x", 1)]
