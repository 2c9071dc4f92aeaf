"""Token counts of whole texts under a byte-level byte-pair vocabulary.

A word's count is its number of bytes minus its merges; no ids are made.
Texts are cut before each space and line break, and every worker remembers the
counts of the pieces it has seen.
"""

from __future__ import annotations

import json
import re

import regex
from pyspark.sql import DataFrame

from sensorflow.llm.bpe import CACHE_PIECES, merge_table, merge_word, ship_file
from sensorflow.llm.text_scan import map_texts

#: The split of byte-level vocabularies: contractions; words, numbers and other marks with the space before them; white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: White space that joins its neighbours differently from single spaces and line breaks.
RUN = regex.compile(r"\s")

UNFIT = -(1 << 60)  # count of a piece that can't be counted apart from its neighbours


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file defines them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        vocab = rules["model"]["vocab"]
        self.merges = merge_table(vocab, rules["model"]["merges"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)")
        self.symbols = [vocab[s] for s in byte_symbols()]
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def word(self, word: str) -> int:
        n = self.words.get(word)
        if n is None:
            if len(self.words) >= CACHE_PIECES:
                self.words.clear()
            symbols = [self.symbols[b] for b in word.encode()]
            self.words[word] = n = len(symbols) - merge_word(symbols, self.merges)
        return n

    def piece(self, piece: str) -> int:
        """Tokens of a piece with the space that stood before it, or of a line break and the piece after it."""
        rest = piece[1:] if piece[:1] == "\n" else piece
        if not rest or RUN.search(rest):
            n = UNFIT
        else:
            n = sum(map(self.word, SPLIT.findall(" " + rest if rest is piece else piece)))
        if len(self.pieces) >= CACHE_PIECES:
            self.pieces.clear()
        self.pieces[piece] = n
        return n

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if not text:
            return 0
        found = self.pieces.get
        # The text starts as if after a line break, which is one token.
        total = -1
        for p in ("\n" + text).replace("\n", " \n").split(" ")[1:]:
            n = found(p)
            total += self.piece(p) if n is None else n
        return total if total >= 0 else sum(map(self.word, SPLIT.findall(text)))

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each document.

    Strings of special tokens inside a text count as one token.  Null and empty
    texts have none.  Repeated rows stay repeated.
    """
    find = ship_file(docs.sparkSession, vocabulary_path)

    def work(batch: list[bytes]) -> dict:
        path = find()
        if path not in _counters:
            _counters[path] = TokenCounter(path)
        counts = [_counters[path].count(t.decode("utf-8", "replace")) for t in batch]
        return {"n_bytes": [len(t) for t in batch], "n_tokens": counts, "over_limit": [c > limit for c in counts]}

    return map_texts(docs, work, "n_bytes long, n_tokens long, over_limit boolean", id_col, text_col)
