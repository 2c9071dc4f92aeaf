"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before left, and the
folder of the other tables.  All stages but the last return the columns that
they were given.  Rows without a ``doc_id`` can't be told apart and pass the
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import near_dedup, packing, quality_classifier, quality_rules, suffix_dedup
from sensorflow.llm.queries import table, vocabulary
from sensorflow.llm.text_scan import stored

MIN_QUALITY = 0.5  # documents that are likelier of low quality go


def drop_low_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good."""
    scores = quality_classifier.quality_scores(docs, table(spark, folder, "labels"), carry=docs.columns)
    return scores.where(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_rule_failures(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.quality_verdicts(docs, table(spark, folder, "labels"), carry=docs.columns)
    return judged.where("kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of repeated ones."""
    groups = stored(near_dedup.near_duplicates(docs), "groups")
    left = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere too; characters cut in half are marked as such."""
    cut = suffix_dedup.remove_repeats(docs, carry=docs.columns)
    text = F.expr("make_valid_utf8(cast(kept as string))")
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": text}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_scores),
    ("quality rules", drop_rule_failures),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before has written."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
