"""All stages on a small invented corpus, stage by stage."""

import random

import pytest

import corpus_pipeline
from sensorflow.llm import near_dedup


def prose(rnd: random.Random, n: int, signs: str = "") -> str:
    return " ".join("".join(rnd.choice("abcdeilnorst") for _ in range(rnd.randint(2, 9))) + signs for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose and documents full of signs, some with a shared id; labels cover the first 300."""
    rnd = random.Random(6)
    rows = [(i, prose(rnd, rnd.randint(40, 90), "$$$" if i % 4 == 0 else ""), "web") for i in range(400)]
    copied, passage = rows[301][1], prose(rnd, 60)
    rows += [(500, copied, "web"), (501, copied + " end", "web")]
    rows += [(510 + i, f"{prose(rnd, 50)} {passage} {prose(rnd, 50)}", "web") for i in range(2)]
    rows += [(600, prose(rnd, 60), "good"), (600, prose(rnd, 60, "$$$"), "bad"), (None, prose(rnd, 60), "no id"), (601, None, "null"), (602, "", "empty")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, row STRING").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id BIGINT, quality INT").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append(docs.collect())
    scored, _, apart, cut, packed = left
    kept = {r.doc_id for r in scored}
    assert sum((i in kept) == (i % 4 != 0) for i in range(400)) >= 390
    # A bad text doesn't take the good one of the same id with it, and rows without an id are judged too.
    assert [r.row for r in scored if r.doc_id == 600] == ["good"] and any(r.doc_id is None for r in scored)
    assert {r.doc_id for r in apart} & {301, 500, 501} == {301}
    texts = {r.doc_id: r.text for r in cut}
    assert all(len(texts[i].split()) < 110 for i in (510, 511))
    assert {r.doc_id for r in packed} == {r.doc_id for r in cut}


def test_whole_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).columns[-2:] == ["sequence_id", "offset"]


def test_near_copies_with_shared_ids(spark):
    rnd = random.Random(9)
    texts = [prose(rnd, 80) for _ in range(24)]
    changed = [t.rsplit(" ", 3)[0] + " x y z" for t in texts]
    rows = [(i % 12, t) for i, t in enumerate(texts)] + [(100 + i % 12, t) for i, t in enumerate(changed)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert len(found) == 48 and all(r.component_id == r.doc_id % 100 for r in found)
