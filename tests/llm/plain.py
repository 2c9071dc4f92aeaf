"""Plain single-process versions of what the text operators compute."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode())


def lower_words(text: str | None) -> list[bytes]:
    return [w.lower() for w in words(text)]


def removed_bytes(texts: list[str | None], length: int) -> list[list[bool]]:
    """For each byte of each text, whether a string of ``length`` bytes that starts in two places covers it."""
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        until = 0
        for i in range(len(d)):
            if i + length <= len(d) and starts[d[i : i + length]] > 1:
                until = i + length
            gone[i] = i < until
        out.append(gone)
    return out


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    w = lower_words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def near_groups(rows: list[tuple[int, str | None]], percent: int = 75) -> dict[int, int]:
    """The smallest id that links reach, for each id."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    posted: dict = {}
    for n, (_, s) in enumerate(sets):
        for x in s:
            posted.setdefault(x, []).append(n)
    common = Counter((a, b) for at in posted.values() for a in at for b in at if a < b)
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a][1]) + len(sets[b][1]) - n):
            x, y = find(sets[a][0]), find(sets[b][0])
            root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in rows}


def stats(text: str | None) -> dict[str, int]:
    w = [x.decode() for x in words(text)]
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    seen = Counter(windows)
    inside = {i + j for i, x in enumerate(windows) if seen[x] > 1 for j in range(8)}
    return {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}


def base_scores(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, float]]:
    """Tokens, known tokens, training tokens and score by single token counts, for each id."""
    tokens = {i: [*lower_words(t), None] for i, t in rows}
    count = Counter(x for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for x in t)
    n, v = sum(count.values()), len(count)
    return {i: (len(t), sum(count[x] > 0 for x in t), n, sum(math.log10((count[x] + 0.5) / (n + 0.5 * (v + 1))) for x in t)) for i, t in tokens.items()}


def best_matches(rows: list[tuple[int, list | None]], every: int, k: int = 5) -> set[tuple[int, int, int, int]]:
    """Query, rank, id and score of the best inner products of whole vectors."""
    whole = {i: tuple(math.floor(256 * x) for x in v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def best_fit(lengths: list[int], size: int) -> int:
    """Sequences that best fit decreasing needs, one piece at a time."""
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else size) - n)
    return len(rooms)
