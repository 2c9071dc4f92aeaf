"""Groups of near-duplicate documents by MinHash signatures.

Documents are posted under each pair of signature coordinate and value.  A
similar pair agrees in many coordinates, so it must meet in one of the rarest
lists of both (prefix filter); the common lists are skipped when merging.
Pairs that agree in enough coordinates are compared on their full shingle sets.

Equal sets are one class from the start.  In each list, documents are first
held against its smallest document only, which joins most copies; after that,
lists are merged in full only between documents that are still apart, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.text_scan import BASE, Words, map_texts, mix, slices, stored, with_bytes

SHINGLE_WORDS = 5
COORDINATES = 32
# Coordinates that must agree.  Of pairs at similarity 0.75, 3 in 100,000 agree in fewer.
MATCHES = 13
# Documents that are still apart are held against each other by one byte of each of more coordinates.
FINE_COORDINATES = 512
FINE_MATCHES = 343  # agreements below which 2 in 100,000 pairs at similarity 0.75 fall
BLOCK = 1000  # documents of a list that are held against each other at once


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and their texts' numbers, in order; a short text is one shingle."""
    keys, at = words.runs(SHINGLE_WORDS)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if not len(short):
        return keys, text
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        has = words.counts[short] > i
        whole[has] = whole[has] * BASE + words.keys[words.first[short[has]] + i] + np.uint64(1)
    order = np.argsort(np.concatenate([text, short]), kind="stable")
    return np.concatenate([keys, mix(whole ^ np.uint64(0x5851F42D4C957F2D))])[order], np.concatenate([text, short])[order]


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    keys, text = shingles(Words(texts))
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    return [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def min_hashes(keys: np.ndarray, starts: np.ndarray, count: int, seed: int) -> Iterator[np.ndarray]:
    """For each coordinate, the least 32-bit hash of each set; the sets begin at ``starts``."""
    rng = np.random.Generator(np.random.PCG64(seed))
    for a, b in rng.integers(1, 2**63, (count, 2), dtype=np.uint64):
        yield np.minimum.reduceat((keys * (a | np.uint64(1)) + b) >> np.uint64(32), starts)


def signatures(texts: list[bytes]) -> dict:
    """Set sizes, 128-bit sums that name the sets, and MinHash signatures."""
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.zeros((len(texts), COORDINATES), np.int32)
    name = np.zeros((2, len(texts)), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        keys = np.concatenate([sets[i] for i in full])
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        name[0, full] = np.add.reduceat(keys, starts)
        name[1, full] = np.add.reduceat(mix(keys + BASE), starts)
        for c, least in enumerate(min_hashes(keys, starts, COORDINATES, 3)):
            out[full, c] = least.astype(np.uint32).view(np.int32)
    return {"n_shingles": sizes, "set_a": name[0].view(np.int64), "set_b": name[1].view(np.int64),
            "signature": pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES), pa.array(out.ravel()))}


def components(edges: DataFrame, name: str) -> DataFrame:
    """The smallest node that each node of the edges ``(a, b)`` can reach, as ``(node, root)``.

    Every round links all neighbours of a node to the smallest of them, first
    those above the node, then the others; paths shrink by half or more.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), name)
    count = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    state = edges.agg(*count).first()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        larger = stored(larger, name)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.where("a <> b").distinct(), name)
        new = edges.agg(*count).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have at least that similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_of_a"), batch.column("set_of_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                least, most = sorted((len(x), len(y)))
                if 100 * least < percent * most:
                    keep.append(False)
                    continue
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * common >= percent * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_of_a", "set_of_b").mapInArrow(similar, f"a {kind}, b {kind}")


def apart(lists: DataFrame) -> DataFrame:
    """Pairs of documents from different groups that meet in a list and agree in ``FINE_MATCHES`` bytes.

    ``lists`` has ``place``, ``doc``, ``root``, ``places`` (all lists of the
    document) and ``fine``.  Each pair comes from the first list that both
    share.  Documents of
    a group that fills whole blocks of a list get blocks of their own, which
    are not held against each other; all others share mixed blocks.
    """
    sizes = lists.groupBy("place", "root").agg(F.count("*").alias("n"))
    wide = F.col("n") >= BLOCK
    sizes = sizes.select("place", "root", F.struct(wide.alias("wide"), F.when(wide, F.col("root")).otherwise(F.lit(0)).alias("root")).alias("group"), "n")
    kinds = sizes.groupBy("place", "group").agg(F.sum("n").alias("n"))
    blocks = kinds.select("place", "group", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / BLOCK).cast("int"))).alias("part"))
    blocks = blocks.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("group", "part"))).alias("blocks"))
    own = lists.join(sizes.drop("n"), ["place", "root"]).join(blocks, "place")
    parts = F.size(F.filter("blocks", lambda b: b["group"] == F.col("group")))
    own = own.withColumn("mine", F.array_position("blocks", F.struct("group", F.pmod(F.xxhash64("doc"), parts).cast("int").alias("part"))))
    # All blocks but those of the same wide group.
    others = F.filter(F.sequence(F.lit(1), F.size("blocks")),
                      lambda i: ~(F.col("group.wide") & (F.element_at("blocks", i)["group"] == F.col("group"))))
    met = own.select("place", "doc", "root", "places", "fine", "mine", F.explode(others).alias("other"))
    groups = (met.groupBy("place", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
              .agg(F.collect_list(F.struct("doc", "root", "places", "fine", (F.col("mine") <= F.col("other")).alias("first"))).alias("docs"))
              .where(F.size("docs") > 1).select("place", "i", "j", "docs"))
    kind = lists.schema["doc"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("docs")
            flat, bounds = docs.flatten(), docs.offsets.to_numpy() - docs.offsets[0].as_py()
            ids, roots = flat.field("doc").to_numpy(), flat.field("root").to_numpy()
            signs = np.frombuffer(b"".join(flat.field("fine").to_pylist()), np.uint8).reshape(-1, FINE_COORDINATES)
            own = flat.field("places")
            sizes = np.diff(own.offsets.to_numpy())
            places = np.zeros((len(flat), sizes.max(initial=0)), np.int64)  # an id with several texts has the lists of all
            row = np.repeat(np.arange(len(flat)), sizes)
            places[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = own.flatten().to_numpy()
            place = batch.column("place").to_numpy()
            first = flat.field("first").to_numpy(zero_copy_only=False)
            same = (batch.column("i").to_numpy() == batch.column("j").to_numpy())
            left, right = [], []
            for k in range(len(docs)):
                at = np.arange(bounds[k], bounds[k + 1])
                a, b = (at, at) if same[k] else (at[first[at]], at[~first[at]])
                for x in a:
                    y = b[(roots[b] != roots[x]) & ((ids[b] < ids[x]) | (not same[k]))]
                    y = y[np.count_nonzero(signs[y] == signs[x], axis=1) >= FINE_MATCHES]
                    # Lists are in order, so the first that both have is the least.
                    earlier = places[x][places[x] < place[k]]
                    y = y[~np.isin(places[y], earlier[earlier != 0]).any(axis=1)]
                    left.append(np.full(len(y), ids[x]))
                    right.append(ids[y])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    pairs = groups.mapInArrow(compare, f"a {kind}, b {kind}")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by shingle sets with a similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, the document's own included) and ``kept`` (whether that is its
    own) for every row.  Ids are whole numbers.  Texts without words have no
    shingles and stand alone.  Rows that share an id count as one document with
    several texts.  Rows without an id stand alone, with a null component, and
    are kept.
    """
    signed = stored(map_texts(docs, signatures, "n_shingles long, set_a long, set_b long, signature array<int>", id_col, text_col), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    # One document stands for all of equal sets.
    classes = stored(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc")), "classes")
    reps = classes.join(known, (classes["doc"] == known["doc_id"]) & (classes["set_a"] == known["set_a"]) & (classes["set_b"] == known["set_b"]))
    reps = reps.select("doc", "signature").distinct()
    posted = reps.select("doc", F.posexplode("signature").alias("c", "v")).select("doc", F.xxhash64("c", "v").alias("place"))
    shared = posted.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
    # Lists of one document can't pair it; what is left of its coordinates, rarest first, shrinks by as many.
    ranked = posted.join(shared, "place").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("n", "place"))).alias("lists"))
    prefix = ranked.where(F.size("lists") >= MATCHES).select("doc", F.explode(F.slice("lists", 1, F.size("lists") - (MATCHES - 1))).alias("list"))
    lists = stored(prefix.select("doc", F.col("list.place").alias("place")), "lists")

    hubs = lists.groupBy("place").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub <> last")
    met = lists.join(hubs, "place").where("doc <> hub").groupBy("doc", "hub").agg(F.count("*").alias("n"))
    stars = met.groupBy("doc").agg(F.max(F.struct("n", (-F.col("hub")).alias("hub"))).alias("best")).select(F.col("doc").alias("a"), (-F.col("best.hub")).alias("b"))
    stars = stored(stars, "stars")

    # Shingle sets of all documents that share a list.
    wanted = lists.join(hubs, "place", "left_semi").select(F.col("doc").alias("doc_id")).distinct()
    sets = stored(with_sets(with_bytes(docs, id_col, text_col).join(wanted, "doc_id", "left_semi")), "sets")
    links = stored(confirmed(stars, sets, percent), "links")
    roots = components(links, "roots")

    placed = lists.join(roots, lists["doc"] == roots["node"], "left").select("place", "doc", F.coalesce("root", "doc").alias("root"))
    placed = stored(placed, "placed")
    mixed = placed.groupBy("place").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    own_lists = lists.groupBy("doc").agg(F.collect_list("place").alias("places"))
    open_lists = placed.join(mixed, "place", "left_semi").join(own_lists, "doc").join(sets.select(F.col("doc_id").alias("doc"), "fine"), "doc")
    more = confirmed(apart(stored(open_lists, "open-lists")), sets, percent)
    found = components(links.union(more), "components")

    named = classes.join(found, classes["doc"] == found["node"], "left").select("set_a", "set_b", F.coalesce("root", "doc").alias("root"))
    out = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce(F.when(F.col("n_shingles") > 0, F.col("root")), F.col("doc_id")))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def with_sets(texts: DataFrame) -> DataFrame:
    """``doc_id``, the sorted shingle hashes of each text as bytes, and its finer signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").to_pylist()
            for a, b in slices(text):
                sets = shingle_sets(text[a:b])
                fine = np.zeros((b - a, FINE_COORDINATES), np.uint8)
                full = np.flatnonzero([len(s) for s in sets])
                if len(full):
                    starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
                    for c, least in enumerate(min_hashes(np.concatenate([sets[i] for i in full]), starts, FINE_COORDINATES, 4)):
                        fine[full, c] = least
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([f.tobytes() for f in fine], pa.binary())],
                                                 ["doc_id", "shingles", "fine"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, shingles binary, fine binary")
