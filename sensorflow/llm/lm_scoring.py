"""Log likelihoods of whole texts under a language model of the corpus.

A text is its lower-cased words and one end.  The likelihood of a token is that
of its subword id, the hashed beginning of the word, given the ids before it,
times that of the word among the corpus's words with the same id:

* a causal self-attention model predicts subword ids; overlapping windows give
  each token a context and score it once;
* counts of all training tokens give the share of a word within its id.

The most frequent words travel to the tasks as a table of bounded size; the
others meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.attention import WINDOW, descend, forward, pack, start, unpack
from sensorflow.llm.text_scan import Words, slices, stored, with_bytes

IDS = 64  # subword ids; the low bits of a word's key
BEFORE, END = 0, 1  # ids of the place before a text and of its end
PIECE = 3  # bytes at the beginning of a word that make its subword id
OVERLAP = 16  # tokens of context that a window repeats from the one before it
END_KEY = np.uint64(END)
MAX_COMMON = 200_000  # frequent words that are sent to every task at most
COUNT_AT_ONCE = 4_000_000  # tokens counted together before they are shuffled
ROUNDS = 3  # parts of the training windows, after each of which the tasks' models are averaged


class Tokens:
    """Keys of all tokens of some texts, each text ending with ``END_KEY``."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts)
        pieces = words.ranges.of(words.starts, np.minimum(words.ends, words.starts + PIECE))
        keys = words.keys & ~np.uint64(IDS - 1) | pieces % np.uint64(IDS - 2) + np.uint64(2)
        self.counts = words.counts + 1
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.keys = np.full(self.first[-1], END_KEY)
        self.keys[np.arange(len(keys)) + words.text] = keys
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.ids = (self.keys & np.uint64(IDS - 1)).astype(np.int64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the tokens' values by text."""
        return np.add.reduceat(values, self.first[:-1])

    def before(self) -> np.ndarray:
        """The subword id before each token."""
        ids = np.roll(self.ids, 1)
        ids[self.first[:-1]] = BEFORE
        return ids

    def windows(self, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First token, size and number within its text of the windows that cover all tokens, each repeating ``overlap`` tokens."""
        step = WINDOW - overlap
        n = np.maximum(0, -(-(self.counts - WINDOW) // step)) + 1
        text = np.repeat(np.arange(len(n)), n)
        number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        begin = self.first[text] + number * step
        return begin, np.minimum(self.first[text + 1] - begin, WINDOW), number


def count_tokens(texts: DataFrame) -> DataFrame:
    """``key`` and number ``n`` of all tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            text = batch.column("text").to_pylist()
            for a, b in slices(text):
                waiting.append(Tokens(text[a:b]).keys)
                if sum(map(len, waiting)) > COUNT_AT_ONCE:
                    yield counted()
        if waiting:
            yield counted()

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def training_windows(texts: DataFrame) -> DataFrame:
    """Consecutive windows that hold all subword ids of the texts, each after the id before it, and the ``part`` of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            text = batch.column("text").to_pylist()
            for a, b in slices(text):
                tokens = Tokens(text[a:b])
                ids, before = tokens.ids.astype(np.uint8), tokens.before().astype(np.uint8)
                begin, size, _ = tokens.windows(0)
                out = [before[i : i + 1].tobytes() + ids[i : i + n].tobytes() for i, n in zip(begin, size)]
                part = (made + np.arange(len(out))) % ROUNDS
                made += len(out)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(part.astype(np.int32))], ["ids", "part"])

    return texts.select("text").mapInArrow(run, "ids binary, part int")


def train(windows: DataFrame) -> np.ndarray:
    """One pass over all windows, a part after the other; the partitions' models are averaged after each part."""
    weights = pack(start(IDS))
    for part in range(ROUNDS):

        def fit(batches: Iterator[pa.RecordBatch], flat: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            model, n = unpack(flat, IDS), 0
            for batch in batches:
                rows = batch.column("ids").to_pylist()
                ids = np.zeros((len(rows), WINDOW + 1), np.int64)
                counts = np.zeros((len(rows), WINDOW), bool)
                for i, r in enumerate(rows):
                    ids[i, : len(r)] = np.frombuffer(r, np.uint8)
                    counts[i, : len(r) - 1] = True
                model = descend(model, ids[:, :-1], ids[:, 1:], counts)
                n += len(rows)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([pack(model).astype(float)], pa.list_(pa.float64())), pa.array([n])], ["weights", "n"])

        each = windows.where(F.col("part") == part).select("ids").mapInArrow(fit, "weights array<double>, n long").select("n", F.posexplode("weights").alias("place", "weight"))
        mean = each.groupBy("place").agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).collect()
        for r in mean:
            weights[r["place"]] = r["weight"]
    return weights


def id_likelihoods(flat: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Natural log likelihood of each token's subword id, from overlapping windows."""
    model = unpack(flat, IDS)
    previous = tokens.before()
    out = np.zeros(len(tokens.ids), np.float32)
    # A text's first window scores all its tokens, each later one those after the overlap.
    begin, size, number = tokens.windows(OVERLAP)
    order = np.argsort(size, kind="stable")
    for i in range(0, len(order), 256):
        rows = order[i : i + 256]
        width = int(size[rows].max())
        at = np.minimum(begin[rows][:, None] + np.arange(width), len(tokens.ids) - 1)
        p = forward(model, previous[at])[0]
        found = np.take_along_axis(p, tokens.ids[at][..., None], 2)[..., 0]
        place = np.arange(width)
        scored = (place < size[rows][:, None]) & ((place >= OVERLAP) | (number[rows] == 0)[:, None])
        out[at[scored]] = np.log(found[scored] + 1e-30)
    return out


def language_scores(docs: DataFrame, trains: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 likelihoods of every whole text; rows that fulfil the SQL condition ``trains`` over ``doc_id`` teach.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training texts
    hold), ``train_tokens`` (their number of tokens), ``base_score`` (by single
    token counts with half a count added to each) and ``score`` (by the model).
    A null or empty text is an end alone.  Without training texts all tokens
    are unknown.  Repeated rows are scored alike and count each.
    """
    spark = docs.sparkSession
    texts = with_bytes(docs, id_col, text_col)
    teaching = texts.where(trains)
    counts = stored(count_tokens(teaching), "token-counts")
    weights = train(stored(training_windows(teaching), "training-windows"))

    totals, kinds = np.zeros(IDS), np.zeros(IDS)
    for r in counts.groupBy(F.col("key").bitwiseAND(IDS - 1).alias("id")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[r["id"]], kinds[r["id"]] = r["n"], r["words"]
    n_train, n_kinds = int(totals.sum()), int(kinds.sum())
    within = np.log10(totals + 0.5 * (kinds + 1))

    # The least count whose words, with all more frequent ones, fit the table.
    scale = F.floor(F.log2("n") * 8).cast("int")
    common_from, size = 0.0, 0
    for r in sorted(counts.groupBy(scale.alias("scale")).count().collect(), reverse=True):
        size += r["count"]
        if size > MAX_COMMON:
            common_from = r["scale"] + 1
            break
    is_common = scale >= common_from
    common = counts.where(is_common).toPandas().sort_values("key")
    table = spark.sparkContext.broadcast((common["key"].to_numpy(np.int64), np.log10(common["n"].to_numpy(float) + 0.5), weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, flat = table.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            text = batch.column("text").to_pylist()
            for a, b in slices(text):
                tokens = Tokens(text[a:b])
                signed = tokens.keys.view(np.int64)
                place = np.minimum(np.searchsorted(keys, signed), max(len(keys) - 1, 0))
                found = keys[place] == signed if len(keys) else np.zeros(len(signed), bool)
                model = id_likelihoods(flat, tokens) / np.log(10) - within[tokens.ids]
                rows = row + np.arange(b - a)
                rare = ~found
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(rows), pa.array(tokens.counts), pa.array(tokens.sums(found.astype(np.int64))),
                     pa.array(tokens.sums(np.where(found, logs[place] if len(keys) else 0.0, 0.0))), pa.array(tokens.sums(model)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(tokens.sums(rare.astype(np.int64)))]).astype(np.int32)), pa.array(signed[rare]))],
                    ["doc_id", "row", "n_tokens", "n_common", "common_log", "model_log", "rare"])
                row += b - a

    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.mapInArrow(score, f"doc_id {id_type}, row long, n_tokens long, n_common long, common_log double, model_log double, rare array<long>"), "scored")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.where(~is_common), "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_log"))
    out = scored.drop("rare").join(rare, "row", "left")
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    logs = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) + (F.col("n_tokens") - known) * F.log10(F.lit(0.5))
    return out.select("doc_id", "n_tokens", known.alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
                      (logs - F.col("n_tokens") * float(np.log10(n_train + 0.5 * (n_kinds + 1)))).alias("base_score"),
                      (logs + F.col("model_log")).alias("score"))
