"""Shared pieces of the text operators: passing documents to numpy in bounded
slices, cutting them into words, and hashing any byte range in constant time.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``.  Hashes are
polynomials over bytes modulo 2**64, read from running sums: the hash of a
range needs two sums and one multiplication, whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflow.session import scratch_path

SLICE_BYTES = 2 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def inverse(a: int) -> int:
    """The inverse of an odd number modulo 2**64."""
    return pow(int(a), -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i up to n."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("up", int(BASE)), ("down", inverse(int(BASE)))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class RangeHash:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Words:
    """The words of several texts, in order.

    ``starts`` and ``ends`` are places in ``data``, the texts joined by line
    breaks; ``first[i]`` is the number of the first word of text i, and
    ``first[i + 1]`` that after its last.
    """

    def __init__(self, texts: list[bytes], lower: bool = True):
        joined = b"\n".join([*texts, b""])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)]) if texts else np.zeros(1, np.int64)
        inside = ~IS_SPACE[self.data]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.ranges = RangeHash(self.data)
        self.keys = self.ranges.of(self.starts, self.ends)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of n words within a text, and the number of its first word."""
        if len(self.keys) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        size = len(self.keys) - n + 1
        total = np.zeros(size, np.uint64)
        for i in range(n):
            total *= BASE
            total += self.keys[i : i + size]
        at = np.flatnonzero(self.text[:size] == self.text[n - 1 :])
        return mix(total[at]), at


def per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of values by text, for n texts."""
    return np.bincount(text, weights=values, minlength=n) if len(text) else np.zeros(n)


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``limit`` bytes; a longer text stands alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def with_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and whole texts as UTF-8 bytes, a null text being empty."""
    text = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"").cast("binary"))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))


def map_texts(docs: DataFrame, work: Callable[[list[bytes]], dict], schema: str,
              id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Apply ``work`` to slices of the texts; it returns columns with a value for each text.

    With ``carry`` each row keeps a struct ``row`` of those columns of its document,
    the text among them, so that it travels once.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.struct(*carry).alias("row")) if carry else with_bytes(docs, id_col, text_col)
    same = [f for f in rows.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ([t or b"" for t in batch.column("row").field(text_col).cast(pa.binary()).to_pylist()] if carry
                     else batch.column("text").to_pylist())
            for a, b in slices(texts):
                out = work(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).slice(a, b - a) for f in same), *(pa.array(v) if not isinstance(v, pa.Array) else v for v in out.values())],
                    [*(f.name for f in same), *out])

    return rows.mapInArrow(run, StructType([*same, *StructType.fromDDL(schema)]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read to the shared work folder, and read it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
