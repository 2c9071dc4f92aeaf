"""The text operators applied to whole tables of a folder.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import bpe, lm_scoring, near_dedup, packing, quality_classifier, quality_rules, suffix_dedup, spelling, token_counts, url_filter, vector_search, whitening, window_packing

#: Host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(column: str, of: int) -> str:
    """SQL for a stable split of ids: CRC-32 of the id as text, modulo a number."""
    return f"crc32(cast({column} as string)) % {of}"


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each crawled page by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere too."""
    cut = suffix_dedup.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that a document is of high quality; a quarter of the ids is held out from training."""
    scores = quality_classifier.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), f"{remainder('doc_id', 4)} <> 2")
    return scores.select("doc_id", F.coalesce(F.expr(f"{remainder('doc_id', 4)} = 2"), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, and which of them to keep."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    return bpe.encode_decode(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    judged = quality_rules.quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, and whether it exceeds a context of 512."""
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar embeddings for every fiftieth id."""
    return vector_search.most_similar(table(spark, folder, "embeddings"), "id % 50 = 0")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log likelihood of each document under a model of the corpus; a fifth of the ids is held out from training."""
    scores = lm_scoring.language_scores(table(spark, folder, "documents"), f"{remainder('doc_id', 5)} <> 1")
    held_out = F.coalesce(F.expr(f"{remainder('doc_id', 5)} = 1"), F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the common word that each may be a misspelling of."""
    return spelling.spelling_variants(table(spark, folder, "documents"))


def windowed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training windows of 4096 tokens, in their own order."""
    return window_packing.pack_in_order(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings, in 64ths, along their 16 whitened components."""
    vectors = table(spark, folder, "embeddings").withColumn("vector", F.transform(vector_search.whole_vector(F.col("embedding"), 64), lambda x: x + 1_000_000))
    # Beyond 64 bits a squared deviation is null; its decimal form in the operator has no such limit.
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
