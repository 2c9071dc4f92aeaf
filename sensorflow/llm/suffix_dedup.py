"""Removal of passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes covers it that starts in two places.
Equal strings are found by sorting suffixes, one bucket at a time.

Buckets come from anchors: the least of the hashed ``GRAM``-byte strings within
a window of ``length`` bytes.  Equal windows have equal anchors, so windows meet
in the bucket of their anchor, and anchors that occur once need no sorting.
Neighbouring windows with one anchor travel as one segment, and equal segments
as one.  Within a bucket, suffixes are sorted by their first bytes; long ties
are settled by ranks, computed beforehand, of the suffixes at the places of a
difference cover, so that memory depends on the size of a bucket alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflow.llm.text_scan import RangeHash, slices, stored

GRAM = 32
BUCKET_BYTES = 2 << 20  # text that is sorted at once, but for a single larger anchor
WIDE = 20_000  # different segments of an anchor, some 5 MB, beyond which its bucket is split by whole windows

#: A perfect difference set: every number from 0 to 30 is the difference of two of these modulo 31.
COVER = (1, 5, 11, 24, 25, 27)
PERIOD = 31
PAD = 320

IN_COVER = np.isin(np.arange(PERIOD), COVER)


def shifts() -> np.ndarray:
    """For two places modulo the period: the least step that brings both into the cover."""
    out = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            out[a, b] = next(d for d in range(PERIOD) if IN_COVER[(a + d) % PERIOD] and IN_COVER[(b + d) % PERIOD])
    return out


SHIFTS = shifts()


def windows(data: np.ndarray, hashes: RangeHash, start: int, end: int, length: int) -> tuple[np.ndarray, ...]:
    """Segments of the text at ``start:end``: first window, number of further windows, hashed anchor and hashed bytes."""
    n = end - start
    if n < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(start, end - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # The high bits order grams, the low bits hold the place: the leftmost wins a tie.
    place = np.uint64((1 << 32) - 1)
    least = (grams & ~place) | (at - start).astype(np.uint64)
    width, wide = length - GRAM + 1, 1
    while 2 * wide <= width:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < width:
        least = np.minimum(least[: len(least) - (width - wide)], least[width - wide :])
    anchor = (least & place).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return first, last - first, grams[anchor[first]], hashes.of(start + first, start + last + length)


def ranks_of(keys: list[np.ndarray]) -> np.ndarray:
    """Dense ranks of rows by several keys, the first being the foremost."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def sorted_suffixes(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The places in the order of the text that follows them, as far as ``depth`` bytes decide.

    ``text`` must go on for ``PAD`` bytes after the last place and its depth.
    """
    words = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | text[i : len(words) + i]
    # Ranks at the cover: by 32 bytes first, then by twice as many periods each round.
    size = len(words) - 24
    cover = np.flatnonzero(np.resize(IN_COVER, size))
    rank = np.zeros(size + PAD, np.int64)
    rank[cover] = ranks_of([words[cover + 8 * i] for i in range(4)]) + 1
    known = PERIOD
    while known < depth:
        rank[cover] = ranks_of([rank[cover], rank[cover + known]]) + 1
        known *= 2
    # First bytes, then ties against a pivot of each group by ranks a common step ahead.
    group = ranks_of([words[places + 8 * i] for i in range(4)])
    order = np.argsort(group, kind="stable")
    places, group = places[order], group[order]
    open_ = np.ones(len(places), bool)
    while True:
        edges = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(np.append(edges, len(group)))
        open_ &= np.repeat(sizes > 1, sizes)
        at = np.flatnonzero(open_)
        if not len(at):
            return places
        pivot = np.repeat(places[edges + sizes // 2], sizes)[at]
        step = SHIFTS[places[at] % PERIOD, pivot % PERIOD]
        side = np.sign(rank[places[at] + step] - rank[pivot + step])
        order = np.lexsort([side, group[at]])
        places[at], side = places[at][order], side[order]
        split = group * 3 + 1
        split[at] = group[at] * 3 + 1 + side
        open_[at] = side != 0  # equal to the pivot: settled
        group = np.cumsum(np.diff(split, prepend=split[0]) != 0)


def repeated_windows(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, which of its windows of ``length`` bytes start elsewhere in the bucket too."""
    text = np.frombuffer(b"".join([*segments, bytes(length + 2 * PAD)]), np.uint8)
    sizes = np.array([len(s) for s in segments])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    first = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(starts - first, counts)
    order = sorted_suffixes(text, places, length)
    names = RangeHash(text).of(order, order + length)
    equal = names[1:] == names[:-1]
    twice = np.zeros(len(text), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return [twice[a : a + n] for a, n in zip(starts, counts)]


def runs(mask: np.ndarray) -> list[dict]:
    """Stretches of true values, first and last place."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


RUNS = "runs array<struct<first:int,last:int>>"


def segments_of(texts: DataFrame, length: int) -> DataFrame:
    """The segments of all texts: ``key`` of the text, first window ``at``, ``span``, ``anchor`` and ``segment`` hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, all_texts = batch.column("key").to_numpy(), batch.column("text").to_pylist()
            for a, b in slices(all_texts):
                data = np.frombuffer(b"".join(all_texts[a:b]), np.uint8)
                hashes = RangeHash(data)
                ends = np.cumsum([len(t) for t in all_texts[a:b]])
                found = [windows(data, hashes, end - len(t), end, length) for t, end in zip(all_texts[a:b], ends)]
                at, span, anchor, segment = (np.concatenate(c) for c in zip(*found))
                key = np.repeat(keys[a:b], [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(at.astype(np.int32)), pa.array(span.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64))],
                                                 ["key", "at", "span", "anchor", "segment"])

    return texts.mapInArrow(run, "key long, at int, span int, anchor long, segment long")


def segment_texts(texts: DataFrame, homes: DataFrame, length: int) -> DataFrame:
    """The bytes of segments, read from the texts they first occur in."""
    wanted = homes.groupBy("key").agg(F.collect_list(F.struct("anchor", "segment", "n", "wide", "at", "span")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column("cuts")
            flat, counts = cuts.flatten(), np.diff(cuts.offsets.to_numpy())
            at, span = flat.field("at").to_pylist(), flat.field("span").to_pylist()
            text = np.repeat(np.arange(len(batch)), counts).tolist()
            bytes_of = batch.column("text").to_pylist()
            out = [bytes_of[t][a : a + s + length] for t, a, s in zip(text, at, span)]
            yield pa.RecordBatch.from_arrays([flat.field(c) for c in ("anchor", "segment", "n", "wide")] + [pa.array(out, pa.binary())], ["anchor", "segment", "n", "wide", "bytes"])

    joined = texts.join(wanted, "key").select("text", "cuts")
    return joined.mapInArrow(run, "anchor long, segment long, n long, wide boolean, bytes binary")


def sort_buckets(cut: DataFrame, length: int) -> DataFrame:
    """Repeated windows of the segments that occur once, from suffix sorting in buckets of whole anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def bucket() -> pa.RecordBatch:
            found = repeated_windows([r[3] for r in rows], length)
            out = [(r[0], r[1], runs(f)) for r, f in zip(rows, found) if r[2] == 1 and f.any()]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int64()),
                                               pa.array([r[2] for r in out], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))], ["anchor", "segment", "runs"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "n", "bytes"))):
                if size > BUCKET_BYTES and row[0] != rows[-1][0]:
                    yield bucket()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield bucket()

    dealt = cut.select("anchor", "segment", "n", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, f"anchor long, segment long, {RUNS}")


def split_buckets(cut: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many segments: each window is a bucket of its own, and counts meet by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("bytes").to_pylist()
            for a, b in slices(texts):
                data = np.frombuffer(b"".join(texts[a:b]), np.uint8)
                sizes = np.array([len(t) for t in texts[a:b]])
                counts = sizes - length + 1
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                start = place + np.repeat(np.cumsum(sizes) - sizes, counts)
                row = np.repeat(np.arange(a, b), counts)
                names = RangeHash(data).of(start, start + length)
                yield pa.RecordBatch.from_arrays([batch.column("anchor").take(pa.array(row)), batch.column("segment").take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(names.view(np.int64))],
                                                 ["anchor", "segment", "place", "window"])

    each = cut.select("anchor", "segment", "bytes").mapInArrow(run, "anchor long, segment long, place int, window long").distinct()
    each = stored(each, "windows")
    twice = each.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return (each.join(twice, ["anchor", "window"]).groupBy("anchor", "segment")
            .agg(F.collect_list(F.struct(F.col("place").alias("first"), F.col("place").alias("last"))).alias("runs")))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere in the texts.

    Strings are judged on the texts as given, and lie within one of them.
    Returns for each row ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed
    stretches, ``start`` and ``end`` in bytes) and ``kept`` (the other bytes);
    with ``carry`` also a struct ``row`` of those columns.
    Null texts are empty; texts shorter than ``length`` stay whole; repeated
    rows repeat each other.
    """
    text = F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"").cast("binary"))
    row = [F.struct(*carry).alias("row")] if carry else []
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), *row).withColumn("key", F.xxhash64("doc_id", "text"))
    found = stored(segments_of(texts.select("key", "text"), length), "segments")
    classes = found.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(F.struct("key", "at", "span")).alias("home"))
    classes = stored(classes.select("anchor", "segment", "n", "home.*"), "segment-classes")
    # An anchor with one segment needs no sorting: its windows repeat if the segment does.
    anchors = classes.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1")
    homes = classes.join(anchors, "anchor").withColumn("wide", F.col("segments") > WIDE)
    cut = stored(segment_texts(texts.select("key", "text"), homes, length), "segment-texts")
    once = sort_buckets(cut.where("not wide"), length).union(split_buckets(cut.where("wide"), length))
    whole = classes.where("n > 1").select("anchor", "segment", F.array(F.struct(F.lit(0).alias("first"), F.col("span").alias("last"))).alias("runs"))
    repeated = stored(once.join(whole, ["anchor", "segment"], "left_anti").union(whole), "repeated")
    spans = F.transform("runs", lambda r: F.struct((F.col("at") + r["first"]).alias("start"), (F.col("at") + r["last"] + length).alias("end")))
    covered = found.join(repeated, ["anchor", "segment"]).select("key", spans.alias("spans")).groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("found"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for data, parts in zip(batch.column("text").to_pylist(), batch.column("found")):
                merged: list[list[int]] = []
                if parts.is_valid:
                    pairs = np.column_stack([parts.values.field("start").to_numpy(), parts.values.field("end").to_numpy()])
                    for start, end in pairs[np.argsort(pairs[:, 0], kind="stable")].tolist():
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                bounds = [0, *(x for m in merged for x in m), len(data)]
                kept.append(b"".join([data[a:b] for a, b in zip(bounds[::2], bounds[1::2])]))
                spans.append([{"start": a, "end": b} for a, b in merged])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            sizes = pc.cast(pc.binary_length(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], sizes, pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             [*batch.schema.names[:-2], "n_bytes", "spans", "kept"])

    same = texts.drop("key", "text")
    schema = StructType([*same.schema.fields, *StructType.fromDDL("n_bytes long, spans array<struct<start:int,end:int>>, kept binary").fields])
    return texts.join(covered, "key", "left").select(*same.columns, "text", "found").mapInArrow(cut_out, schema)
