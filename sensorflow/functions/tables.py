"""Users' own table functions: Python classes that give rows for their arguments."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorflow.session import ship_package


class Phrases:
    """``phrases(line, length)``: every run of ``length`` words, joined by single spaces.

    Only spaces separate words.  A null line, or one with too few words, has no rows.
    """

    returns = "phrase STRING"

    def eval(self, line: str | None, length: int) -> Iterator[tuple[str]]:
        words = [w for w in (line or "").split(" ") if w]
        for i in range(len(words) - length + 1):
            yield (" ".join(words[i : i + length]),)


def table_function(handler: type):
    """A class with ``eval`` and the columns it ``returns`` as a table function for DataFrame calls."""
    return F.udtf(handler, returnType=handler.returns)


def register_table_function(spark: SparkSession, name: str, handler: type) -> None:
    """Make a table function callable from SQL, as in ``FROM t, LATERAL name(t.value, 2)``."""
    ship_package(spark)
    spark.udtf.register(name, table_function(handler))
