"""Exact search for the vectors with the highest inner products.

Vector-approximation files: a block of vectors keeps, beside the exact values,
the coarse cells that they fall into.  One pass over the cells bounds all scores
from both sides.  Exact vectors are then read from the best upper bound down,
until no unread bound can reach the last of the best results.

Queries and candidates meet in blocks of bounded size, and each query's best
results of all blocks are merged by a window that keeps the first rows early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.text_scan import BASE, mix, stored

CELL_BITS = 3  # whole values of a component that share a cell: 2**3
READ = 16  # exact vectors read before the bounds are looked at again
BLOCK = 1024  # vectors of a block


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query numbers, ids and scores of each query's k best vectors other than its own id; ties to smaller ids."""
    # Of equal vectors only the smallest ids can be among the best; one of them may be the query.
    weights = mix(np.arange(1, vectors.shape[1] + 1, dtype=np.uint64) * BASE)
    name = (vectors.view(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
    order = np.lexsort([ids, name])
    first = np.flatnonzero(np.diff(name[order], prepend=~name[order[:1]]) != 0)
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    order = order[place <= k]
    vectors, ids = vectors[order], ids[order]

    cells = (vectors >> CELL_BITS << CELL_BITS).astype(float)
    exact = queries.astype(float)
    width = (1 << CELL_BITS) - 1
    base = exact @ cells.T
    lower = base + width * np.minimum(exact, 0).sum(axis=1)[:, None]
    upper = base + width * np.maximum(exact, 0).sum(axis=1)[:, None]
    lower[query_ids[:, None] == ids[None, :]] = upper[query_ids[:, None] == ids[None, :]] = -np.inf
    enough = min(k, len(ids)) - 1
    least = -np.partition(-lower, enough, axis=1)[:, enough]
    out: list[tuple[np.ndarray, ...]] = []
    for q in range(len(queries)):
        near = np.flatnonzero((upper[q] >= least[q]) & (upper[q] > -np.inf))
        near = near[np.argsort(-upper[q, near], kind="stable")]
        scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(near), READ):
            if len(scores) == k and scores[-1] > upper[q, near[at]]:
                break
            read = near[at : at + READ]
            scores = np.concatenate([scores, vectors[read] @ queries[q]])
            found = np.concatenate([found, ids[read]])
            best = np.lexsort([found, -scores])[:k]
            scores, found = scores[best], found[best]
        out.append((np.full(len(found), q), found, scores))
    return tuple(np.concatenate(c) for c in zip(*out))


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null or has a null or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def blocks(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Rows of ``id``, ``vector`` in numbered blocks of about ``size``."""
    n = max(1, -(-rows.count() // size))
    number = F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int").alias("number")
    packed = rows.groupBy(F.size("vector").alias("width"), number).agg(F.collect_list(F.struct("id", "vector")).alias(name))
    return packed, n


def most_similar(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best matches of every row that fulfils the SQL condition ``is_query`` over ``id``.

    Scores are inner products of components times ``scale``, rounded down.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    smaller ids, and a query with fewer candidates has fewer rows.  Rows with
    the query's id are no candidates.  Repeated rows count once.  Vectors that
    are null, or hold a null or non-finite component, and rows without an id
    take no part; vectors of different lengths aren't compared.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole_vector(F.col(vector_col), scale).alias("vector"))
    rows = stored(rows.where("id is not null and vector is not null").distinct(), "vectors")
    queries, n = blocks(rows.where(is_query), "queries", BLOCK)
    candidates, _ = blocks(rows, "candidates", BLOCK)
    spread = candidates.select("width", "candidates", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("number"))

    def matrix(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        values = block.values
        ids = values.field("id").to_numpy()
        return ids, values.field("vector").flatten().to_numpy().reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, c in zip(batch.column("queries"), batch.column("candidates")):
                query_ids, query_vectors = matrix(q)
                ids, values = matrix(c)
                at, found, scores = nearest(query_vectors, query_ids, values, ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[at], query_vectors[at].sum(axis=1), found, scores)], ["query_id", "query_sum", "vec_id", "score"])

    found = queries.join(spread, ["width", "number"]).select("queries", "candidates").mapInArrow(search, "query_id long, query_sum long, vec_id long, score long")
    # Rows that share a query id but not the vector are queries of their own.
    best = Window.partitionBy("query_id", "query_sum").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
