"""Spelling variants, training windows and whitened vectors against plain versions."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import bidiagonal, piece_ids, spelling, text_scan, whitening, window_packing

WORD = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def plain_variants(rows: list[tuple[int, str | None]]) -> set[tuple]:
    counts: Counter[str] = Counter()
    for i, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for run in "".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in lower).split(" "):
            if run:
                h = zlib.crc32(f"{i}:{run}".encode())
                counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = Counter({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, counts[w], len(near[w]), form[w], counts[form[w]] if form[w] else None, root))
    return out


@pytest.fixture(scope="module")
def misspelt() -> list[tuple[int, str | None]]:
    """Invented words, some a chain of ever rarer misspellings, with capitals, accents and signs."""
    rnd = random.Random(3)
    base = ["".join(rnd.choice("abcé") for _ in range(rnd.randint(6, 12))) for _ in range(60)]
    words = base * 3
    chain = "gardening"
    for n in (1500, 140, 12):
        words += [chain] * n
        chain = chain[:4] + rnd.choice("xyz") + chain[4:]
    for word in base:
        at = rnd.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :], "aaaaaaaa", "aaaaaaaaa"]
    words = [w.upper().replace("É", "é") if rnd.random() < 0.1 else w for w in words]
    rnd.shuffle(words)
    texts = [" ".join(words[i : i + 40]) + rnd.choice([".", "×", "-_3", "中"]) for i in range(0, len(words), 40)]
    return [*enumerate(texts * 2), (900, None), (901, ""), (902, " \n"), (903, "z" * 30_000 + " " + "z" * 30_000)]


def test_spelling_variants(spark, misspelt):
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in misspelt], "doc_id BIGINT, text STRING, word STRING, n INT").repartition(3)
    columns = ["word", "n", "n_near", "form", "form_n", "root"]
    rows = [tuple(r) for r in spelling.spelling_variants(docs).select(columns).collect()]
    found = set(rows)
    assert found == plain_variants(misspelt) and len(rows) == len(found)
    assert any(form and root != form for *_, form, _, root in found)  # a chain of two links
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_words_are_not_broadcast(spark, misspelt):
    docs = spark.createDataFrame(misspelt, "doc_id BIGINT, text STRING")
    words = text_scan.stored(spelling.word_counts(docs, 7), "words")
    for found in (spelling.near_words(words), spelling.spelling_variants(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_ids_of_texts(monkeypatch):
    """Every id is the library's, for odd characters and for texts that are cut into slices."""
    rnd = random.Random(1)
    letters = "aAbBéÉß'stm.,!?<|>endoftxÀ×ÿ 0123²́İΣ\x85\xa0-_\n\t\U0001f600´~"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 40))) for _ in range(3000)] + ["<|endoftext|> It's", "", "we'll they'RE''s l's't 'd've", "it's"]
    word = Tokenizer.from_file(WORD)
    encoder = piece_ids.PieceIds(WORD)
    for limit in (2 << 20, 10):
        monkeypatch.setattr(piece_ids, "SLICE_BYTES", limit)
        for some in (texts, [" ".join(texts)]):
            ids, bounds = encoder.encode([t.encode() for t in some], 2)
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [word.encode(t, add_special_tokens=False).ids + [2] for t in some]


def padding(length: int, capacity: int) -> int:
    return 0 if length & (length - 1) == 0 else capacity - length


def test_best_cuts():
    """The queue finds cuts as cheap as a search over all windows."""
    rnd = np.random.default_rng(5)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rnd.integers(1, 12, 60))])
        penalty = rnd.integers(0, 9, len(places))
        least = [0]
        for i in range(1, len(places)):
            least.append(min(least[j] + padding(int(places[i] - places[j]), 32) for j in range(i) if places[i] - places[j] <= 32) + penalty[i] + window_packing.WINDOW)
        cuts = window_packing.best_cuts(places, penalty, 32)
        cost = sum(padding(b - a, 32) + penalty[np.searchsorted(places, b)] + window_packing.WINDOW for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == places[-1] and cost == least[-1]


def test_windows(spark, misspelt):
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in misspelt + misspelt[:1]], "doc_id BIGINT, text STRING, start INT, ids INT").coalesce(2)
    word, size = Tokenizer.from_file(WORD), 256
    found = window_packing.pack_in_order(docs, WORD, size).collect()
    ids = {i: np.array([*word.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in misspelt}
    want = Counter(i for i, _ in misspelt + misspelt[:1])
    covered: Counter[int] = Counter()
    for r in found:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        covered[r.doc_id] += r.length
    assert covered == {i: n * len(ids[i]) for i, n in want.items()}
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= size
    assert sum(padding(n, size) for n in filled.values()) < 0.03 * sum(covered.values())
    assert window_packing.pack_in_order(docs.limit(0), WORD).collect() == []


def test_whitening(spark):
    rnd = np.random.default_rng(2)
    values = np.floor(rnd.normal(size=(300, 20)) * np.linspace(5, 60, 20) @ np.linalg.qr(rnd.normal(size=(20, 20)))[0]).astype(int) + 1_000_000
    rows = [(i, v) for i, v in enumerate(values.tolist())] + [(1000, values[0].tolist())] * 5
    odd = [(2000, None), (2001, [None] * 20), (2002, [1, 2]), (2003, [])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id BIGINT, vector ARRAY<BIGINT>, n INT").repartition(40)
    found = whitening.whiten(vectors).collect()
    assert len(found) == 305 * 16 and {r.n for r in found} == {300} and max(r.identity_error for r in found) < 1e-9
    centred = values - values.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 300)
    by_component: dict[int, list[tuple[float, float]]] = {}
    for r in found:
        v = np.array(dict(rows)[r.vec_id])
        assert int(r.deviation) == int(((300 * v - values.sum(axis=0)) ** 2).sum())
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum())
        by_component.setdefault(r.component, []).append((r.whitened, (v - values.mean(axis=0)) @ directions[:, -r.component] / variances[-r.component] ** 0.5))
    for pairs in by_component.values():
        ours, theirs = np.array(pairs).T
        assert np.sign(ours @ theirs) * ours == pytest.approx(theirs, abs=1e-8)
    assert whitening.whiten(vectors.where("vec_id = 1000")).collect() == whitening.whiten(vectors.limit(0)).collect() == []


def test_many_triangles(spark):
    values = np.random.default_rng(3).integers(-50, 50, (200, 4))
    vectors = spark.createDataFrame([(v,) for v in values.tolist()], "vector ARRAY<BIGINT>").repartition(40)
    r = whitening.triangle(vectors, whitening.centre(vectors, 4))
    assert r.T @ r == pytest.approx(np.cov(values.T, bias=True))


def test_singular_vectors_of_equal_and_missing_values():
    rnd = np.random.default_rng(0)
    turn = lambda n: np.linalg.qr(rnd.normal(size=(n, n)))[0]
    cases = [turn(40), np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]), rnd.normal(size=(30, 5)) @ rnd.normal(size=(5, 30)), np.array([[-2.0]]), np.zeros((3, 3)),
             turn(30) @ np.diag(1 + 1e-9 * np.arange(30)) @ turn(30), rnd.normal(size=(12, 12)) * 10.0 ** -np.arange(12)]
    for a in cases:
        values, vectors, total = bidiagonal.right_singular(a, 16)
        want = np.linalg.svd(a, compute_uv=False)
        want = want[want > 1e-11 * want[0]][:16]
        assert values == pytest.approx(want, rel=1e-5) and total == pytest.approx((a**2).sum())
        assert vectors.T @ vectors == pytest.approx(np.eye(len(want)), abs=1e-10)
        assert (a @ vectors).T @ (a @ vectors) == pytest.approx(np.diag(values**2), abs=1e-10 * max(want, default=1) ** 2)
