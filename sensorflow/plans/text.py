"""Jobs over lines of text (``text_lines``): word counts and sketches.

Tokens split on U+0020 with trailing empty tokens dropped (see
:mod:`sensorflow.operators.words`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.tables import Phrases, register_table_function, table_function
from sensorflow.operators import words
from sensorflow.session import scratch_path
from sensorflow.sources.tables import text_lines
from sensorflow.sources.text import text_scan

# Tokens of every line in DuckDB: split on spaces, trailing empty tokens dropped.
TOKENS_SQL = r"""
WITH s AS (SELECT line_id, string_split(value, ' ') AS parts FROM text_lines),
f AS (
  SELECT line_id, CASE WHEN len(parts) = 1 THEN parts
                       ELSE parts[1:coalesce(list_max(list_transform(range(1, len(parts) + 1),
                                                                     lambda i: CASE WHEN parts[i] <> '' THEN i ELSE 0 END)), 0)]
                  END AS toks
  FROM s)
SELECT line_id, toks[p + 1] AS word, CAST(p AS INTEGER) AS pos
FROM (SELECT line_id, toks, unnest(range(0, len(toks))) AS p FROM f)
"""

WORD_COUNT_FILE_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"


def word_count_file(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """``(word, n)`` over every line of ``text_lines``, written to
    ``output_path`` (by default a new folder) and read back."""
    output_path = output_path or scratch_path(spark, "word-count")
    words.word_count(text_lines(spark, data_dir)).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def word_count_files(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Word count over text files read line by line; writes ``(word, n)`` to
    ``output_path`` and returns what was written."""
    counts = words.word_count(text_scan(spark, input_path))
    counts.write.mode("overwrite").format(fmt).save(output_path)
    return spark.read.format(fmt).load(output_path)


STREAM_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count
FROM ({TOKENS_SQL})
"""


def running_word_count(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Batch form of the running word count: every token occurrence with its
    word's count so far in order of ``(line_id, pos)``."""
    out = words.running_word_count(text_lines(spark, data_dir), "line_id", "value", buckets)
    return out.select("line_id", "pos", "word", "running_count")


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct tokens (within 2%) and the exact token count."""
    return words.approx_distinct_words(text_lines(spark, data_dir), "value", lg_k)


def approx_frequent_words(spark: SparkSession, data_dir: str, support: float = 0.005,
                          error: float = 0.0005) -> DataFrame:
    """Words making up at least 0.5% of tokens, with approximate counts."""
    return words.frequent_words(text_lines(spark, data_dir), "value", support, error)


TEXT_LINE_STREAM_SQL = "SELECT line_id, value FROM text_lines"


PHRASE_COUNT_SQL_SQL = """
WITH w AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS words FROM text_lines),
p AS (SELECT words, unnest(range(1, len(words))) AS i FROM w)
SELECT words[i] || ' ' || words[i + 1] AS phrase, count(*) AS cnt FROM p GROUP BY phrase
"""


def phrase_count_sql(spark: SparkSession, data_dir: str, length: int = 2, handler: type = Phrases,
                     function: str = "phrases", view: str = "lines") -> DataFrame:
    """Register a table function, apply it to every line in SQL, and count each of its rows.

    ``handler`` is any class as :class:`~sensorflow.functions.tables.Phrases` that takes a line and a number.
    """
    text_lines(spark, data_dir).createOrReplaceTempView(view)
    register_table_function(spark, function, handler)
    return spark.sql(f"SELECT t.*, count(*) AS cnt FROM {view} l, LATERAL {function}(l.value, {int(length)}) t GROUP BY ALL")


def phrase_count(spark: SparkSession, data_dir: str, length: int = 2, handler: type = Phrases) -> DataFrame:
    """The result of :func:`phrase_count_sql` by DataFrame calls."""
    rows = text_lines(spark, data_dir).select("value").lateralJoin(table_function(handler)(F.col("value").outer(), F.lit(length))).drop("value")
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("cnt"))
