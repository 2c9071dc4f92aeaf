"""Statistics of whole documents that the quality operators judge by."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sensorflow.llm.text_scan import RangeHash, Words, map_texts, mix, per_text

WINDOW = 8  # words in a window that counts as repeated when found again

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks")
STATS_SCHEMA = ", ".join(f"{name} long" for name in STATS)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
MARKS = np.zeros(256, bool)
MARKS[list(b".,;:!?\"'()-")] = True


def distinct_per_text(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of different keys in each text."""
    _, first = np.unique(mix(keys + text.astype(np.uint64)), return_index=True)
    return np.bincount(text[first], minlength=n)


def repeated_words(words: Words, n: int) -> np.ndarray:
    """Words of each text inside a window of ``WINDOW`` words that the text holds twice or more."""
    keys, at = words.runs(WINDOW)
    keys = mix(keys + words.text[at].astype(np.uint64))
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(n, np.int64)
    found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    edges = np.zeros(len(words.keys) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW, -1)
    return np.bincount(words.text[np.cumsum(edges[:-1]) > 0], minlength=n)


def repeated_lines(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those among them equal to an earlier one, by text."""
    ends = np.flatnonzero(words.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(words.text_starts, starts, "right") - 1
    lines = np.bincount(text, minlength=n)
    return lines, lines - distinct_per_text(words.ranges.of(starts, ends), text, n)


def text_stats(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The statistics ``STATS`` of each text; all zero for a text without words."""
    n = len(texts)
    words = Words(texts, lower=False)
    data, bounds = words.data, words.text_starts

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(sums[bounds])

    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    lines, dup_lines = repeated_lines(words, n)
    out = {
        "n_words": words.counts,
        "word_chars": per_text(chars[words.ends] - chars[words.starts], words.text, n),
        "n_symbols": count(SYMBOLS[data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated_words(words, n),
        "n_lines": lines,
        "n_distinct_words": distinct_per_text(words.keys, words.text, n),
        "n_upper": count(UPPER[data]),
        "n_digits": count(DIGITS[data]),
        "n_marks": count(MARKS[data]),
    }
    return {name: out[name].astype(np.int64) for name in STATS}


def document_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row of ``doc_id`` and ``STATS`` for each document, from its whole text.

    A null or empty text has zeros.  Repeated rows stay repeated.  With ``carry``
    each row keeps a struct ``row`` of those columns.
    """
    return map_texts(docs, text_stats, STATS_SCHEMA, id_col, text_col, carry)


#: Scale-free features as SQL expressions over ``STATS``.
RATIOS = {
    "length": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated": "n_repeat_words / greatest(n_words, 1)",
    "distinct": "n_distinct_words / greatest(n_words, 1)",
    "upper": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
}


def ratios_of(stats: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``RATIOS`` of statistics in memory: the expressions are arithmetic that Python reads as SQL does."""
    return {name: eval(e, {"ln": np.log, "greatest": np.maximum}, stats) for name, e in RATIOS.items()}
