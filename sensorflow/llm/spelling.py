"""Spelling variants: words one edit apart, and the common word behind each.

Words one edit apart are found by asymmetric chunks.  The longer word of a pair
(either, if they are equally long) contributes two disjoint chunks, its halves.
One edit leaves a half as it was, at the same place or shifted by one, so the
other word contributes its grams of that length at the places within one shift.

Half a word is shared by many others in a large vocabulary.  Each chunk is
therefore joined together with one of the two chunks of the remaining half,
where the same holds: the edit lies in one of its parts and leaves the other as
it was.  Candidates then agree in three quarters of their letters, and a check
of the whole words follows.

Tables of words are far larger in memory than as compressed files, by whose size
Spark would broadcast them.  Their joins therefore ask for a merge.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.text_scan import stored, with_bytes

RUN = re.compile("[a-zÀ-ÿ]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
HELD_WORDS = 500_000  # different words that a task counts before it hands them on
TYPO_RATE = 31  # one in so many runs loses a letter


def word_counts(docs: DataFrame, min_length: int, typo_rate: int = TYPO_RATE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs: ``word``, ``n``.

    Words are runs of Latin letters, A-Z in lower case.  About one in
    ``typo_rate`` of the different runs of a document is misspelt on purpose: it
    loses one letter, chosen by a checksum of the document's id and the run.
    """
    rows = with_bytes(docs, id_col, text_col).select(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).cast("binary").alias("name"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                own = crc32(name)
                runs = Counter(RUN.findall(text.decode("utf-8", "replace").translate(UPPER)))
                for run, n in runs.items():
                    if len(run) >= min_length:
                        h = crc32(run.encode(), own)
                        if h % typo_rate == 0:
                            at = h % len(run)
                            run = run[:at] + run[at + 1 :]
                            if len(run) < min_length:
                                continue
                        held[run] += n
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def chunk_keys(word: Column, longer: int) -> Column:
    """What a word shares with words that are ``longer`` letters longer and differ by one edit.

    A word of L letters has four parts that end at L/4, L/2, 3L/4 and L.  Key j
    leaves part j out; for a shorter word the part is a letter shorter.
    """
    length = F.length(word) + longer
    half = F.floor(length / 2)
    ends = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]

    def key(j: int) -> Column:
        before = F.substring(word, F.lit(1), ends[j].cast("int"))
        after = F.substring(word, (ends[j + 1] - longer + 1).cast("int"), F.length(word))
        return F.struct(F.lit(j).alias("part"), length.cast("int").alias("length"), before.alias("before"), after.alias("after"))

    return F.array(*[key(j) for j in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that are one edit apart, each way round: ``word``, ``n``, ``other``, ``other_n``.

    Words need at least four letters.
    """
    chunks = words.select(F.col("word").alias("long_word"), F.col("n").alias("long_n"), F.explode(chunk_keys(F.col("word"), 0)).alias("key")).select("long_word", "long_n", "key.*")
    grams = words.select("word", "n", F.explode(F.concat(chunk_keys(F.col("word"), 0), chunk_keys(F.col("word"), 1))).alias("key")).select("word", "n", "key.*")
    # Of two equally long words only the smaller takes the part of the shorter one.
    apart = (F.length("word") < F.length("long_word")) | (F.col("word") < F.col("long_word"))
    pairs = (grams.join(chunks.hint("merge"), ["part", "length", "before", "after"]).where(apart & (F.levenshtein("word", "long_word", 1) == 1))
             .select("word", "n", F.col("long_word").alias("other"), F.col("long_n").alias("other_n")).distinct())
    swapped = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.explode(swapped).alias("pair")).select("pair.*")


def root_words(links: DataFrame, steps: int) -> DataFrame:
    """The last word that links lead to, for links ``word``, ``form`` in chains of at most ``steps``."""
    found = links.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(max(steps, 1), 2))):
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, typo_rate: int = TYPO_RATE,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group words with the common word that they are a variant of.

    Takes words of at least ``min_length`` letters that occur ``min_count`` times
    or more (see ``word_counts``).  A word's ``form`` is the most frequent word one edit
    away (ties: the smallest), if that is at least ``ratio`` times as frequent.
    Following forms to the last gives its ``root``.

    Returns ``word``, ``n``, ``n_near`` (words one edit away), ``form``,
    ``form_n`` and ``root``.  ``form`` and ``form_n`` are null for words without
    a form, which are their own root.  Null texts have no words, repeated rows
    count each, and an empty table gives an empty one.
    """
    words = stored(word_counts(docs, min_length, typo_rate, id_col, text_col).where(F.col("n") >= min_count), "words")
    pairs = near_words(words)
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = stored(pairs.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                  .select("word", "n_near", F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct("best.form", (-F.col("best.n")).alias("n"))).alias("best")), "near-words")
    links = near.where("best is not null").select("word", "best.form")
    most = words.agg(F.max("n").alias("n")).first()["n"] or 1
    # Each form is ratio times as frequent as the word before it, which bounds the chains.
    roots = root_words(links, int(log(most, ratio)) + 1)
    return (words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.form").alias("form"),
                    F.col("best.n").alias("form_n"), F.coalesce("root", "word").alias("root")))
