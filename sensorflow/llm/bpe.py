"""Byte-pair encoding of whole texts, and its inverse.

Texts are cut at white space and each different piece is encoded once per
worker.  A piece is first covered by greedy longest matches.  Such a cover is
the byte-pair encoding exactly if no merge of the vocabulary would have crossed
any border between neighbours before the tokens beside it were complete; numpy
tests that for all borders at once.  Only pieces with a border that fails are
merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sensorflow.llm.text_scan import map_texts

CACHE_PIECES = 1_000_000  # encoded pieces that a worker remembers at most

NEVER = np.int64(1) << 40


def ship_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Send a vocabulary file to the executors; the result finds it on any of them."""
    name = path.rstrip("/").rpartition("/")[2]
    spark.sparkContext.addFile(path)
    return lambda: SparkFiles.get(name)


def merge_table(vocab: dict[str, int], merges: list) -> dict[int, int]:
    """For each pair of ids that merges, packed into one number: its rank and the merged id, packed alike."""
    table: dict[int, int] = {}
    for rank, m in enumerate(merges):
        a, b = m if isinstance(m, list) else m.split(" ")
        table.setdefault(vocab[a] << 20 | vocab[b], rank << 20 | vocab[a + b])
    return table


def merge_word(symbols: list[int], table: dict[int, int]) -> int:
    """Merge the leftmost pair of the lowest rank until none is left; the number of merges.

    Pairs wait in a heap, and a linked list holds the symbols, so that long
    words take n log n steps.  Merged symbols stay in the list, with -1 where
    they took over a neighbour.
    """
    n = len(symbols)
    found = table.get
    heap = [(m >> 20) << 32 | i for i in range(n - 1) if (m := found(symbols[i] << 20 | symbols[i + 1])) is not None]
    if not heap:
        return 0
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    merges = 0
    while heap:
        top = heappop(heap)
        i = top & 0xFFFFFFFF
        j = after[i]
        if j >= n or (a := symbols[i]) < 0 or (m := found(a << 20 | symbols[j])) is None or m >> 20 != top >> 32:
            continue  # one of the two has merged meanwhile
        merges += 1
        symbols[i] = a = m & 0xFFFFF
        symbols[j] = -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (m := found(a << 20 | symbols[k])) is not None:
                heappush(heap, (m >> 20) << 32 | i)
        if (h := before[i]) >= 0 and (m := found(symbols[h] << 20 | a)) is not None:
            heappush(heap, (m >> 20) << 32 | h)
    return merges


class Vocabulary:
    """A byte-pair vocabulary with its text rules, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        model = rules["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        self.merges = merge_table(self.ids, model["merges"])
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.names = {i: s for s, i in (*self.ids.items(), *self.special.items())}
        self.longest = max(map(len, self.ids))
        self._borders: tuple | None = None

    # -- tables for the test of borders -------------------------------------

    def borders(self) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens that encode themselves; for every token the rank of its last
        merge and the parts joined by it; the pairs that merge, and their ranks."""
        if self._borders is None:
            size = max(self.ids.values()) + 1
            made, left, right = np.full(size, -1, np.int64), np.arange(size), np.arange(size)
            codes = np.fromiter(self.merges, np.int64, len(self.merges))
            ranks = np.fromiter(self.merges.values(), np.int64, len(self.merges))
            first = np.unique(ranks & 0xFFFFF, return_index=True)[1]  # merges are in order of rank
            t = ranks[first] & 0xFFFFF
            made[t], left[t], right[t] = ranks[first] >> 20, codes[first] >> 20, codes[first] & 0xFFFFF
            ranks >>= 20
            order = np.argsort(codes)
            self._borders = ({}, made, left, right, codes[order], ranks[order])
            whole = made < 0
            merged = np.flatnonzero(made >= 0)
            # A merged token encodes itself if its parts do and nothing crosses their border earlier.
            fits = self.compatible(left[merged], right[merged], made[merged])
            for t, ok in zip(merged[np.argsort(made[merged])], fits[np.argsort(made[merged])]):
                whole[t] = ok and whole[left[t]] and whole[right[t]]
            self._borders[0].update({s: i for s, i in self.ids.items() if whole[i]})
        return self._borders

    def compatible(self, x: np.ndarray, y: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """For neighbours x and y: whether merging leaves the border between them alone.

        Undo the merges on both sides of the border from the last to the first;
        at each step the symbols that then touched must not form a pair that
        would have merged before the merge just undone.
        """
        _, made, left, right, codes, ranks = self.borders()
        ok = np.ones(len(x), bool)
        at = np.arange(len(x))
        x, y = x.copy(), y.copy()
        limit = np.full(len(x), NEVER) if limit is None else limit.copy()
        while len(at):
            code = x << 20 | y
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            crosses = (codes[place] == code) & (ranks[place] < limit)
            ok[at[crosses]] = False
            going = ~crosses & ((made[x] >= 0) | (made[y] >= 0))
            at, x, y, limit = at[going], x[going], y[going], limit[going]
            undo_right = made[y] >= made[x]
            # Of equal pairs the left one merges first.
            limit = np.where(undo_right, made[y] + 1, made[x])
            x, y = np.where(undo_right, x, right[x]), np.where(undo_right, left[y], y)
        return ok

    # -- encoding -----------------------------------------------------------

    def words(self, piece: str) -> list[str]:
        """The words of a piece without special tokens, in the vocabulary's symbols."""
        tokenizer = self.tokenizer
        text = tokenizer.normalizer.normalize_str(piece) if tokenizer.normalizer else piece
        return [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def propose(self, word: str, whole: dict[str, int]) -> list[int]:
        """Greedy longest matches; empty if they don't cover the word."""
        out, i, n = [], 0, len(word)
        while i < n:
            j = min(n, i + self.longest + 1)
            t = whole.get(word[i:] + self.suffix) if j == n else None
            while t is None and j > i + 1:
                j -= 1
                t = whole.get(word[i:j])
            if t is None:
                return []
            out.append(t)
            i = j
        return out

    def merged(self, word: str) -> list[int]:
        symbols = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]]
        merge_word(symbols, self.merges)
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        whole = self.borders()[0]
        out = [self.propose(w, whole) for w in words]
        sizes = np.fromiter(map(len, out), np.int64, len(out))
        flat = np.fromiter((t for ids in out for t in ids), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(out)), sizes)
        inner = np.flatnonzero(word[1:] == word[:-1])
        bad = set(word[inner[~self.compatible(flat[inner], flat[inner + 1])]].tolist())
        bad.update(np.flatnonzero(sizes == 0).tolist())
        for i in bad:
            out[i] = self.merged(words[i])
        return out


class PieceEncoder:
    """Encodes pieces between white space, and remembers a form of their ids."""

    def __init__(self, vocabulary: Vocabulary, form: Callable[[list[int]], object]):
        self.vocabulary, self.form = vocabulary, form
        self.pieces: dict[bytes, object] = {}
        self.words: dict[str, list[int]] = {}

    def learn(self, pieces: Iterable[bytes]) -> None:
        """Make sure that ``self.pieces`` holds all the given pieces."""
        wanted = set(pieces)
        new = [p for p in wanted if p not in self.pieces]
        if len(self.pieces) + len(new) > CACHE_PIECES:
            self.pieces.clear()
            new = list(wanted)
        if len(self.words) > CACHE_PIECES:
            self.words.clear()
        v = self.vocabulary
        cut: list[tuple[bytes, list[str | int]]] = []
        for piece in new:
            text = piece.decode("utf-8", "replace")
            if text.isascii() and text.isalpha():
                cut.append((piece, [text.lower()]))
                continue
            parts: list[str | int] = []
            for part in v.special_split.split(text) if v.special_split else [text]:
                if part in v.special:
                    parts.append(v.special[part])
                elif part:
                    parts.extend(v.words(part))
            cut.append((piece, parts))
        fresh = list({w for _, parts in cut for w in parts if isinstance(w, str) and w not in self.words})
        self.words.update(zip(fresh, v.encode_words(fresh)))
        for piece, parts in cut:
            ids: list[int] = []
            for w in parts:
                ids.append(w) if isinstance(w, int) else ids.extend(self.words[w])
            self.pieces[piece] = self.form(ids)


_encoders: dict[tuple[str, str], PieceEncoder] = {}


def piece_encoder(path: str, kind: str, form: Callable[[Vocabulary], Callable[[list[int]], object]]) -> PieceEncoder:
    """The worker's encoder for a vocabulary and a form of results, kept between tasks."""
    key = (path, kind)
    if key not in _encoders:
        vocabulary = Vocabulary(path)
        _encoders[key] = PieceEncoder(vocabulary, form(vocabulary))
    return _encoders[key]


def text_forms(vocabulary: Vocabulary) -> Callable[[list[int]], object]:
    names = vocabulary.names
    return lambda ids: (len(ids), " ".join(map(str, ids)), " ".join(names[i] for i in ids)) if ids else None


def encode_decode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                  texts: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    For vocabularies that lower-case words and drop white space.  Returns
    ``doc_id``, ``n_tokens``, and SHA-256 sums of the decimal ids joined by
    spaces and of the decoded text; with ``texts`` also ``ids`` and
    ``decoded`` themselves.  Null and empty texts have no ids and decode to an
    empty text.  Repeated rows stay repeated.
    """
    find = ship_file(docs.sparkSession, vocabulary_path)

    def work(batch: list[bytes]) -> dict:
        encoder = piece_encoder(find(), "texts", text_forms)
        cut = [t.split() for t in batch]
        encoder.learn(p for pieces in cut for p in pieces)
        out: dict[str, list] = {k: [] for k in ("n_tokens", "ids_sha256", "decoded_sha256", *(("ids", "decoded") if texts else ()))}
        for pieces in cut:
            found = [f for f in map(encoder.pieces.__getitem__, pieces) if f]
            ids, decoded = " ".join([f[1] for f in found]), " ".join([f[2] for f in found])
            out["n_tokens"].append(sum([f[0] for f in found]))
            out["ids_sha256"].append(hashlib.sha256(ids.encode()).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            if texts:
                out["ids"].append([int(i) for i in ids.split()])
                out["decoded"].append(decoded)
        return out

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<long>, decoded string" * texts
    return map_texts(docs, work, schema, id_col, text_col)
