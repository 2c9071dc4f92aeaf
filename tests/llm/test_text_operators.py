"""The text operators against plain versions on small documents, odd ones included."""

import hashlib
import os
import random

import numpy as np
import plain
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import attention, bpe, lm_scoring, near_dedup, packing, quality_classifier, quality_rules, suffix_dedup, token_counts, url_filter, vector_search

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORD = f"{VOCABULARIES}/word_bpe_49k.json"
BYTE = f"{VOCABULARIES}/byte_bpe_50k.json"
COLUMNS = "doc_id BIGINT, text STRING, key STRING, spans STRING, n BIGINT"  # some share names with inner columns


def documents() -> list[tuple[int, str | None]]:
    """Invented texts: prose, copies with changed words, shared passages, repeats, odd characters, nulls."""
    rnd = random.Random(8)
    words = ["".join(rnd.choice("abcdefgh\u00e9") for _ in range(rnd.randint(2, 8))) for _ in range(300)]
    prose = lambda n: [rnd.choice(words) for _ in range(n)]
    passage = " ".join(prose(60))
    base = prose(150)
    texts: list[str | None] = [" ".join(prose(rnd.randint(1, 120))) for _ in range(20)]
    for changes in (0, 0, 1, 2, 3, 4, 6, 9, 14):
        copy = list(base)
        for at in rnd.sample(range(150), changes):
            copy[at] = rnd.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(prose(20)) + "\n" + passage + "\n" + " ".join(prose(20)) for _ in range(4)]
    texts += [None, "", " \n\t ", "One two", "one TWO", "x" * 700, "ab " * 200, "same line\nsame line\nother\n", "a\u3000b  c\r\n<|endoftext|> d's \u03a3 \U0001f600 ", "longer " + "y" * 3000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "k", "s", 1) for i, t in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeated_passages(docs, none, rows):
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for (i, text), gone in zip(rows, plain.removed_bytes([t for _, t in rows], 200)):
        data = (text or "").encode()
        assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert sum(s.end - s.start for s in found[i].spans) == sum(gone)
    assert suffix_dedup.remove_repeats(none).collect() == []


def test_split_buckets_agree(docs, monkeypatch):
    whole = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()}
    monkeypatch.setattr(suffix_dedup, "WIDE", 1)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()} == whole


def test_near_duplicates(docs, none, rows, monkeypatch):
    groups = plain.near_groups(rows)
    want = {i: (len(plain.shingles(t)), groups[i], groups[i] == i) for i, t in rows}
    for block in (near_dedup.BLOCK, 2):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()} == want
    assert near_dedup.near_duplicates(none).collect() == []


def test_encoding_and_counts(docs, none, rows):
    word, byte = Tokenizer.from_file(WORD), Tokenizer.from_file(BYTE)
    encoded = {r.doc_id: r for r in bpe.encode_decode(docs, WORD, texts=True).collect()}
    counted = {r.doc_id: r for r in token_counts.token_counts(docs, BYTE).collect()}
    for i, text in rows:
        ids = word.encode(text or "", add_special_tokens=False).ids
        assert encoded[i].ids == ids and encoded[i].decoded == word.decode(ids, skip_special_tokens=False)
        assert encoded[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert counted[i].n_tokens == len(byte.encode(text or "", add_special_tokens=False).ids)
    assert bpe.encode_decode(none, WORD).collect() == token_counts.token_counts(none, BYTE).collect() == []


def test_full_piece_cache_takes_in_new_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_PIECES", 3)
    encoder = bpe.PieceEncoder(bpe.Vocabulary(WORD), tuple)
    word = Tokenizer.from_file(WORD)
    for text in ("one two three", "two four five", "six seven eight nine ten"):
        encoder.learn(p.encode() for p in text.split())
        assert [i for p in text.split() for i in encoder.pieces[p.encode()]] == word.encode(text, add_special_tokens=False).ids


def test_packing(docs, none, rows):
    word = Tokenizer.from_file(WORD)
    size = 100
    pieces = packing.pack_documents(docs, WORD, size).collect()
    lengths = {i: len(word.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    assert {(r.doc_id, r.piece, r.start, r.length) for r in pieces} == {(i, s // size, s, min(size, n - s)) for i, n in lengths.items() for s in range(0, n, size)}
    sequences: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= size
    assert len(sequences) == plain.best_fit([r.length for r in pieces], size)
    assert packing.pack_documents(none, WORD, size).collect() == []


def test_rule_statistics(spark, docs, none, rows):
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id BIGINT, quality INT")
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, labels).collect()}
    for i, text in rows:
        want = plain.stats(text)
        assert {k: found[i][k] for k in want} == want
        assert found[i].base_failed == (want["n_words"] < 20 or 100 * want["n_repeat_words"] > 30 * want["n_words"])
    assert quality_rules.quality_verdicts(none, labels).collect() == []


def test_quality_models_on_held_out_documents(spark):
    rnd = random.Random(4)
    # Invented documents: prose is good, words with symbols are not.
    texts = [(i, " ".join("".join(rnd.choice("abcdeilnorst") for _ in range(rnd.randint(2, 9))) + ("$$$" if i % 4 == 0 else "") for _ in range(rnd.randint(30, 90)))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id BIGINT, quality INT")
    scores = quality_classifier.quality_scores(docs, labels).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scores if r.doc_id >= 400) >= 195
    kept = quality_rules.quality_verdicts(docs, labels).collect()
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in kept if r.doc_id >= 400) >= 195
    carried = quality_classifier.quality_scores(docs, labels, carry=docs.columns).collect()
    assert {(r.doc_id, round(r.score, 9)) for r in scores} == {(r.row.doc_id, round(r.score, 9)) for r in carried}
    assert {r.score for r in quality_classifier.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_language_scores(docs, none, rows):
    found = {r.doc_id: r for r in lm_scoring.language_scores(docs, "crc32(cast(doc_id as string)) % 5 <> 1").collect()}
    for i, (n, known, total, score) in plain.base_scores(rows).items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (n, known, total)
        assert found[i].base_score == pytest.approx(score) and found[i].score < 0
    assert lm_scoring.language_scores(none, "true").collect() == []


def test_training_windows_hold_whole_texts(docs, rows):
    want = []
    for _, text in rows:
        ids = bytes([lm_scoring.BEFORE, *lm_scoring.Tokens([(text or "").encode()]).ids])
        want += [ids[i : i + attention.WINDOW + 1] for i in range(0, len(ids) - 1, attention.WINDOW)]
    windows = lm_scoring.training_windows(docs.selectExpr("encode(coalesce(text, ''), 'UTF-8') AS text")).collect()
    assert sorted(bytes(r.ids) for r in windows) == sorted(want)
    assert {r.part for r in windows} == set(range(lm_scoring.ROUNDS))


def test_shares_of_large_values():
    x = np.random.default_rng(1).normal(size=(2, 5, 5)).astype(np.float32)
    seen = np.tri(5, dtype=np.float32)
    assert attention.softmax(x + 200, seen) == pytest.approx(attention.softmax(x.copy(), seen), abs=1e-4)


def test_vector_search(spark):
    rnd = random.Random(2)
    rows = [(i, [rnd.uniform(-1, 1) for _ in range(6)]) for i in range(120)] + [(i, [0.5] * 6) for i in range(120, 140)]
    rows += [(200, None), (210, [None] * 6), (220, [float("nan")] * 6), (230, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + rows[:3], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = {tuple(r) for r in vector_search.most_similar(vectors, "id % 10 = 0").collect()}
    assert found == plain.best_matches(rows, 10)
    assert vector_search.most_similar(vectors.limit(0), "true").collect() == []


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block")]
    urls = ["http://A.Example.ORG/en/17?x=1", "https://example.org/en/2#a", "http://x.example.org?y", "http://notexample.org/en/1", "nothing", None, "http://grandcasino-vip.com/en/3", "http://village-school.org/en/3"]
    found = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING"), rules).collect()}
    assert found[0] == ("a.example.org", "/en/17", "example.org/en/1", "block")
    assert found[1] == ("example.org", "/en/2", "org/", "allow")
    assert found[2][:3] == ("x.example.org", "", None)
    assert found[3][2:] == ("org/", "allow")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][3] == "block" and found[7][3] == "allow"


def test_url_rules_against_plain_matching(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    rnd = random.Random(5)
    pick = lambda *parts: "".join(rnd.choice(p) for p in parts)
    urls = [pick(["http://", "HTTPS://", "", "a://b://"], ["", "www.", "x.y."], ["example", "Example", "notexample"], [".org", ".com", ".ORG", "org", ".org."],
                 ["", "/", "/es/", "/en/1", "/en/17/a", "/de", "/de/x", "?a=/es/", "#/es/"], ["", "?q", "#t", "/z\n"]) for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls + urls[:20])], "page_id BIGINT, url STRING, host STRING")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == 420
    for i, url in enumerate(urls + urls[:20]):
        rest = url.split("://", 1)[1] if "://" in url else ""
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(fits, default=(0, None, None))
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, best[1]), url
        assert best[2] in (None, found[i].verdict)
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []


def test_urls_of_unseen_hosts(spark):
    # Hosts made up for the test; none is in the labelled table.
    unwanted = ["grandcasino-vip.com", "poker-night.net", "crackz-keygen.com", "adult-webcam.net", "instant-payday-cash.com"]
    ordinary = ["morning-news.net", "village-school.org", "essex-history.org", "county-hospital.org", "rain-forecast.net", "novel-reviews.com"]
    assert not set(unwanted + ordinary) & set(url_filter.UNWANTED_HOSTS + url_filter.ORDINARY_HOSTS)
    pages = spark.createDataFrame([(h, f"https://{h}/en/{i}") for i, h in enumerate(unwanted + ordinary)], "page_id STRING, url STRING")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, []).collect()}
    assert {h for h in found if found[h] == "block"} == set(unwanted)
