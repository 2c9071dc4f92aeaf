"""Packing of documents into training windows without changing their order.

The documents of a slice stand in a row, and the row is cut into windows.  Cuts
lie at ends of documents or sentences.  Dynamic programming finds the cuts that
cost least: padding, a charge for each window, and penalties for documents and
sentences that are cut apart.  A monotone queue holds the earlier cuts that may
still be the best start of a window, so each possible cut is looked at once.

Slices are packed where they are read, so nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sensorflow.llm.bpe import ship_file
from sensorflow.llm.piece_ids import WORD_END, byte_letters, piece_ids
from sensorflow.llm.text_scan import slices, with_bytes

#: What a window costs, and a cut after a sentence or within one, in tokens of padding.  Cuts between documents are free.
WINDOW, IN_DOCUMENT, IN_SENTENCE = 16, 1, 8
LONGEST = 64  # tokens; longer sentences can be cut within
SENTENCE_END = re.compile(r"\W*[.!?…。！？؟।]\W*")


def ends_sentence(vocabulary_path: str) -> np.ndarray:
    """Whether each id of a byte-level vocabulary is a sign that ends a sentence."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    as_byte = {letter: b for b, letter in byte_letters().items()}
    ends = np.zeros(1 << 20, bool)
    for token, i in vocab.items():
        if token.endswith(WORD_END):
            spelled = bytes(as_byte[c] for c in token.removesuffix(WORD_END)).decode("utf-8", "replace")
            ends[i] = bool(SENTENCE_END.fullmatch(spelled))
    return ends


def possible_cuts(ids: np.ndarray, bounds: np.ndarray, ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, ascending from 0 to the last token, and the penalty of each.

    These are ends of documents and sentences, some places in long sentences,
    and any place near the end, where the last windows have to come out even.
    """
    stops = np.union1d(bounds, np.flatnonzero(ends[ids]) + 1)
    gaps = np.diff(stops)
    long = np.flatnonzero(gaps > LONGEST)
    extra = (gaps[long] - 1) // LONGEST
    within = np.repeat(stops[long], extra) + LONGEST * (np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    places = np.union1d(np.concatenate([stops, within]), np.arange(max(0, len(ids) - capacity), len(ids)))
    penalty = np.where(np.isin(places, stops, assume_unique=True), IN_DOCUMENT, IN_SENTENCE)
    penalty[np.searchsorted(places, bounds)] = 0
    return places, penalty


def best_cuts(places: np.ndarray, penalty: np.ndarray, capacity: int) -> list[int]:
    """The cheapest cuts out of ``places``, the first and last included.

    A window is padded to ``capacity``, except if its length is a power of two.
    No two neighbouring places may be more than ``capacity`` apart.
    """
    even: list[list[int]] = [[] for _ in places]  # earlier places at the distance of a power of two
    size = 1
    while size <= capacity:
        start = np.searchsorted(places, places - size)
        for i in np.flatnonzero(places[start] == places - size).tolist():
            even[i].append(int(start[i]))
        size *= 2
    at, charge = places.tolist(), (penalty + WINDOW).tolist()
    cost, before = [0], [0]
    waiting = deque([0])  # starts of windows, the best first; each is later and dearer than the one before it
    for i in range(1, len(at)):
        while at[waiting[0]] < at[i] - capacity:
            waiting.popleft()
        best = waiting[0]
        least = cost[best] + capacity - at[i] + at[best]
        for j in even[i]:
            if cost[j] < least:
                best, least = j, cost[j]
        least += charge[i]
        cost.append(least)
        before.append(best)
        while waiting and cost[waiting[-1]] + at[waiting[-1]] >= least + at[i]:
            waiting.pop()
        waiting.append(i)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [at[i] for i in reversed(cuts)]


def pack_in_order(docs: DataFrame, vocabulary_path: str, capacity: int = 4096, end_id: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents, each followed by ``end_id``, into windows of at most ``capacity`` tokens.

    Returns a row for each piece of a document within a window: ``doc_id``,
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` (the window) and ``offset`` in the window.
    The pieces of a window follow each other without gaps from 0.

    A null or empty text is its end id alone.  Repeated rows are packed each.
    Documents may be of any length.  An empty table gives an empty one.
    """
    rows = with_bytes(docs, id_col, text_col)
    find = ship_file(docs.sparkSession, vocabulary_path)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = piece_ids(find()), ends_sentence(find())
        windows = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                ids, bounds = encoder.encode(texts[a:b], end_id)
                cuts = np.array(best_cuts(*possible_cuts(ids, bounds, ends, capacity), capacity))
                starts = np.union1d(bounds, cuts)
                starts, stops = starts[:-1], starts[1:]
                doc = np.searchsorted(bounds, starts, "right") - 1
                window = np.searchsorted(cuts, starts, "right") - 1
                held = memoryview(ids.astype("<u4", copy=False)).cast("B")
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(doc + a)),
                    "start": starts - bounds[doc], "length": stops - starts,
                    "ids_crc32": [crc32(held[4 * x : 4 * y]) for x, y in zip(starts.tolist(), stops.tolist())],
                    "doc_tokens": np.diff(bounds)[doc], "sequence_id": windows + window, "offset": starts - cuts[window],
                }
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns.values()], list(columns))
                windows += len(cuts) - 1

    return rows.mapInArrow(pack, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
