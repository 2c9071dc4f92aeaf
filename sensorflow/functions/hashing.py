"""Java ``String.hashCode`` times a factor, as a Spark SQL function.

The hash is the polynomial ``h = 31 * h + unit`` over the UTF-16 code units
of the string, starting from 0, times the factor, wrapped to a signed 32-bit
integer.  Spark's ``hash()`` is Murmur3 and gives other values.  The body is
computed in BIGINT with ``pmod`` so that ANSI mode never overflows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TWO_32 = 4294967296
TWO_31 = 2147483648


def java_hash_sql(arg: str, factor: int | str = 1) -> str:
    """SQL text of the hash of string expression ``arg`` times ``factor``."""
    units = f"regexp_extract_all(hex(encode({arg}, 'UTF-16BE')), '.{{4}}', 0)"
    poly = (f"aggregate({units}, 0L, (h, u) -> pmod(h * 31 + cast(conv(u, 16, 10) as bigint), "
            f"{TWO_32}L))")
    return (f"cast(pmod({poly} * cast({factor} as bigint) + {TWO_31}L, {TWO_32}L) "
            f"- {TWO_31}L as int)")


def register_hash_function(spark: SparkSession, name: str = "hash_code", factor: int = 21) -> str:
    """Register ``name(s STRING) -> INT`` as a temporary SQL function.

    The factor is the function's parameter, fixed at registration as the
    scalar function's constructor argument.  Returns the function name.
    """
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
        f"RETURN {java_hash_sql('s', factor)}")
    return name
