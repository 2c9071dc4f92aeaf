"""The ``id,ts,temp`` line parser.

A line is split on ``,`` with trailing empty fields dropped.  It is good when
it has at least three fields (extra ones are ignored) and

* ``id`` is field 1 exactly as written, possibly empty;
* ``ts`` is an optional sign and 1 to 19 ASCII digits within the signed 64-bit
  range, without spaces;
* ``temp``, after trimming spaces, is a finite decimal number with optional
  sign, digits and/or a fraction, and an optional exponent.

Everything else, a null line included, is bad.  The parser is one anchored
regular expression and casts, all native, so it runs inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A good line as one anchored pattern: field 1 (no comma), a ts of an
# optional sign and 1 to 19 ASCII digits, a temp with spaces around it, then
# nothing or a comma and anything.  This equals splitting on commas, dropping
# trailing empty fields and checking the first three, because a good third
# field is never empty; one pattern keeps the parse a few native calls.
LINE_PATTERN = (r"(?s)^([^,]*),([+-]?[0-9]{1,19}),[ ]*"
                r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ ]*(?:,.*)?\z")


def parse_line(value: Column | str) -> Column:
    """Parse a line into ``struct(ok, sensor_id, ts, temp)``.

    ``ok`` is false for a bad line, and the other fields are then null.
    """
    v = F.col(value) if isinstance(value, str) else value
    shaped = F.coalesce(v.rlike(LINE_PATTERN), F.lit(False))
    ts = F.regexp_extract(v, LINE_PATTERN, 2).try_cast("bigint")
    temp = F.regexp_extract(v, LINE_PATTERN, 3).try_cast("double")
    finite = temp.isNotNull() & ~F.isnan(temp) & (F.abs(temp) != F.lit(float("inf")))
    ok = shaped & F.coalesce(ts.isNotNull() & finite, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.regexp_extract(v, LINE_PATTERN, 1)).alias("sensor_id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, temp).alias("temp"),
    )


def with_parsed(df: DataFrame, value_col: str = "value", out: str = "_parsed") -> DataFrame:
    return df.withColumn(out, parse_line(value_col))


def split_good_bad(df: DataFrame, value_col: str = "value",
                   keep: tuple[str, ...] = ("msg_partition", "msg_offset"),
                   strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse every line; return ``(readings, rejects)`` from one expression.

    ``readings`` has the ``keep`` columns plus ``sensor_id, ts, temp``;
    ``rejects`` has the ``keep`` columns plus the raw value.  With ``strict``
    the readings fail the job on the first bad line instead.
    """
    parsed = with_parsed(df, value_col)
    if strict:
        parsed = parsed.withColumn(
            "_parsed",
            F.when(F.col("_parsed.ok"), F.col("_parsed")).otherwise(
                F.raise_error(F.concat(F.lit("bad reading line: "),
                                       F.coalesce(F.col(value_col), F.lit("<null>"))))))
    good = parsed.where(F.col("_parsed.ok")).select(
        *keep, "_parsed.sensor_id", "_parsed.ts", "_parsed.temp")
    bad = parsed.where(~F.col("_parsed.ok")).select(*keep, value_col)
    return good, bad
