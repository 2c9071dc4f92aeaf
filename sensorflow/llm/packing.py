"""Packing of tokenised documents into sequences of a fixed length.

Best fit decreasing: the longest piece first, each into the open sequence with
the least room that still holds it.  Pieces of one length are alike, so the
packing is worked out on counts by length, whose number the sequence length
bounds, however many documents there are.  Spark then numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.bpe import ship_file
from sensorflow.llm.piece_ids import piece_ids
from sensorflow.llm.text_scan import map_texts, stored

SLOT_PIECES = 10_000  # pieces that are numbered together, on average
MIN_SLOTS = 64


class Places(NamedTuple):
    """Pieces of one length, from number ``rank`` on, lie at ``offset`` in the sequences from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    offset: int


class RoomTree:
    """Segment tree over amounts of room: which have open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        at = room + self.leaves
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, size: int) -> int:
        """The least open room of at least ``size``; -1 if there is none."""
        at = size + self.leaves
        if self.open[at]:
            return size
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return -1


def plan(counts: dict[int, int], capacity: int) -> tuple[list[Places], int]:
    """Places for all pieces, given their number by length, and the number of sequences."""
    tree = RoomTree(capacity)
    rooms: dict[int, list[tuple[int, int]]] = {}  # first sequence and number of sequences, by room
    places: list[Places] = []
    sequences = 0

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            rooms.setdefault(room, []).append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room < 0:
                room, first = capacity, sequences
                n = -(-left // (capacity // length))
                sequences += n
            else:
                first, n = rooms[room].pop()
                if not rooms[room]:
                    tree.set(room, False)
            # The tightest room stays that of the sequence just used until it is full.
            each = room // length
            full, rest = divmod(min(left, n * each), each)
            for layer in range(each):
                size = full + (layer < rest)
                if size:
                    places.append(Places(length, rank, first, capacity - room + layer * length))
                    rank += size
            left -= full * each + rest
            used = full + (rest > 0)
            add(room - each * length, first, full)
            if rest:
                add(room - rest * length, first + full, 1)
            add(room, first + used, n - used)
    return places, sequences


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of each document with ``end_id`` after them, cut only where longer than
    ``capacity``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    find = ship_file(docs.sparkSession, vocabulary_path)

    def work(texts: list[bytes]) -> dict:
        ids, bounds = piece_ids(find()).encode(texts, end_id)
        held, step = memoryview(ids.astype("<u4", copy=False)).cast("B"), 4 * capacity
        sums = [[crc32(held[x : min(x + step, b)]) for x in range(a, b, step)] for a, b in zip((4 * bounds[:-1]).tolist(), (4 * bounds[1:]).tolist())]
        return {"n": np.diff(bounds), "sums": pa.array(sums, pa.list_(pa.int64()))}

    whole = map_texts(docs, work, "n long, sums array<long>", id_col, text_col)
    return whole.select("doc_id", "n", F.posexplode("sums").alias("piece", "ids_crc32")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.least(F.lit(capacity).cast("long"), F.col("n") - F.col("piece").cast("long") * capacity).alias("length"), "ids_crc32")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    A null or empty text is its end id alone.  Repeated rows are packed each.
    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``;
    the pieces of a sequence follow each other without gaps from 0.
    """
    pieces = stored(token_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col), "pieces")
    slots = pieces.count() // SLOT_PIECES + MIN_SLOTS
    pieces = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slots)).cast("int"))
    # Slots number their pieces of a length on their own, after those of earlier slots.
    sizes = stored(pieces.groupBy("length", "slot").agg(F.count("*").alias("n")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "slot"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, _ = plan(counts, capacity)
    places.sort()
    keys = [(p.length, p.rank) for p in places]
    first = np.array([p.rank for p in places], np.int64)
    sequence = np.array([p.sequence for p in places], np.int64)
    offset = np.array([p.offset for p in places], np.int64)
    starts = np.array([bisect_left(keys, (length, 0)) for length in range(capacity + 2)], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(rank), np.int64)
            for size in np.unique(length):
                own = length == size
                lo, hi = starts[size], starts[size + 1]
                at[own] = lo + np.searchsorted(first[lo:hi], rank[own], "right") - 1
            columns = batch.columns[:-1] + [pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1] + ["sequence_id", "offset"])

    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
