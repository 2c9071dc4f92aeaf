"""Token ids of texts for byte-pair vocabularies that never merge across white space.

Numpy cuts a slice of texts into words as the vocabulary's split pattern does,
and each different word is merged once per worker, many in one call and without
the library's general normalising.  Pieces between white space with anything
but plain letters, digits and signs, such as a special token's name, go through
the library as a whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from sensorflow.llm.text_scan import IS_SPACE, SLICE_BYTES, RangeHash

WORD_END = "</w>"
JOINED_WORDS = 1000  # words that are merged in one call
HELD_WORDS = 500_000  # words that a worker remembers at most
SPACE = re.compile(rb"[\t-\r ]")

#: The split pattern that ``cut_words`` follows.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
GAP, LETTER, DIGIT, SIGN, ODD = range(5)
KINDS = np.full(256, ODD, np.uint8)
KINDS[ord("!") : ord("~") + 1] = SIGN
KINDS[ord("0") : ord("9") + 1] = DIGIT
KINDS[ord("a") : ord("z") + 1] = LETTER
KINDS[IS_SPACE] = GAP
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: In UTF-8, letters from À to ÿ are this byte and another; × and ÷ among them are none, and the capitals end at Þ.
ACCENTED, TIMES, DIVIDED, LAST_CAPITAL = 0xC3, 0x97, 0xB7, 0x9E


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


def keep_whole(original: np.ndarray, data: np.ndarray, kinds: np.ndarray, odd: np.ndarray) -> None:
    """Make each piece between white space that holds one of the places ``odd`` a single word, as it was written."""
    edges = np.flatnonzero(np.diff(kinds != GAP, prepend=False, append=False))
    found = np.unique(np.searchsorted(edges[::2], odd, "right") - 1)
    for a, b in zip(edges[::2][found].tolist(), edges[1::2][found].tolist()):
        kinds[a:b] = ODD
        data[a:b] = original[a:b]


def cut_words(original: np.ndarray, plain: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case, where the words in them start and end, and which are pieces kept whole; without ``plain``, all are."""
    data = LOWER[original]
    kinds = KINDS[data]
    lead = np.flatnonzero(data[:-1] == ACCENTED)
    second = data[lead + 1]
    letter = (second != TIMES) & (second != DIVIDED)
    kinds[lead[letter]] = kinds[lead[letter] + 1] = LETTER
    data[lead[letter & (second <= LAST_CAPITAL)] + 1] += 32
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    odd = np.concatenate([np.flatnonzero(kinds == ODD), special]) if plain else np.flatnonzero(kinds != GAP)
    if len(odd):
        keep_whole(original, data, kinds, odd)

    begins = np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)])
    # An ending such as 's is a word if its apostrophe isn't in a row of signs.
    mark = np.flatnonzero(begins & (data == ord("'")) & (kinds == SIGN))
    mark = mark[mark < len(data) - 2]
    one, two = data[mark + 1], data[mark + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = (np.isin(one, np.frombuffer(b"rv", np.uint8)) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    begins[mark[short | long] + 1] = False
    begins[mark[short] + 2] = True
    begins[mark[long] + 3] = True
    edges = np.append(np.flatnonzero(begins), len(data))
    word = kinds[edges[:-1]] != GAP
    starts = edges[:-1][word]
    return data, starts, edges[1:][word], kinds[starts] == ODD


class PieceIds:
    """Ids of texts; those of words are remembered as little-endian bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        steps = [x["type"] for x in (described["normalizer"] or {}).get("normalizers", [])]
        split = (described["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.plain = steps == ["NFC", "Replace", "Lowercase"] and split == PATTERN and described["model"]["end_of_word_suffix"] == WORD_END
        merges = described | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.merger = Tokenizer.from_str(json.dumps(merges))
        self.letters = byte_letters() | {ord(" "): " "}
        vocab = described["model"]["vocab"]
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def merge(self, words: list[bytes]) -> None:
        for at in range(0, len(words), JOINED_WORDS):
            some = words[at : at + JOINED_WORDS]
            ids = np.array(self.merger.encode(b" ".join(some).decode("latin-1").translate(self.letters), add_special_tokens=False).ids, "<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            held = ids.tobytes()
            self.known.update((w, held[a:b]) for w, a, b in zip(some, [0, *ends[:-1]], ends, strict=True))

    def look_up(self, words: list[bytes], odd: list[bool]) -> list[bytes]:
        """Ids of different words; those marked as odd are pieces for the library."""
        new = [i for i, w in enumerate(words) if w not in self.known]
        if len(self.known) + len(new) > HELD_WORDS:
            self.known.clear()
            new = list(range(len(words)))
        self.merge([words[i] for i in new if not odd[i]])
        whole = [words[i] for i in new if odd[i]]
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in whole], add_special_tokens=False) if whole else []
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(whole, found))
        return [self.known[w] for w in words]

    def slice_ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several texts in a row, and how many each text has.

        The words of a slice are told apart by 64-bit hashes; for two of its
        400,000 or so to share one, the odds are about one in 10**9.
        """
        original = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        data, starts, ends, odd = cut_words(original, self.plain)
        word, different = pd.factorize(RangeHash(data).of(starts, ends))
        first = np.empty(len(different), np.int64)
        first[word[::-1]] = np.arange(len(word))[::-1]
        spelled = data.tobytes()
        a, b = starts[first], ends[first]
        words = [spelled[x:y] for x, y in zip(a.tolist(), b.tolist())]
        found = self.look_up(words, odd[first].tolist())
        sizes = np.array([len(f) // 4 for f in found], np.int64)
        stored = np.frombuffer(b"".join(found), "<u4")
        n = sizes[word]
        stops = np.cumsum(n)
        shift = (np.cumsum(sizes) - sizes)[word] - (stops - n)
        ids = stored[np.repeat(shift, n) + np.arange(stops[-1] if len(stops) else 0)]
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return ids, np.diff(np.concatenate([[0], stops])[np.searchsorted(starts, text_starts)])

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts with ``end_id`` after each, in a row, and where each text begins and the last ends.

        A text longer than a slice is cut at white space, which changes no id.
        """
        if len(texts) == 1 and len(texts[0]) > SLICE_BYTES:
            ids = np.concatenate([self.slice_ids([part])[0] for part in parts(texts[0])])
            counts = np.array([len(ids)])
        else:
            ids, counts = self.slice_ids(texts)
        ends = np.cumsum(counts)
        return np.insert(ids, ends, np.uint32(end_id)), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


def parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end at white space, of about a slice each."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + SLICE_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


_encoders: dict[str, PieceIds] = {}


def piece_ids(path: str) -> PieceIds:
    """This worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = PieceIds(path)
    return _encoders[path]
