"""The text operators over the tables of a data folder, with the parameters used in production.

Each function takes (spark, folder) and returns one row for each document
or page of the whole table.  Digests stand in for long outputs (token ids,
lists of spans), so that results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import (
    bpe,
    decontamination,
    html_layout,
    language_model,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    toxicity,
    vector_duplicates,
)
from tracklake.llm.labelled import fold
from tracklake.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _digest(values: Column) -> Column:
    """SHA-256 of an array's values, joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: how many of each common kind, and where all of them are."""
    docs = read_table(spark, folder, "documents").select("doc_id", secrets.secret_spans("text").alias("spans"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    common = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return docs.select("doc_id", *map(number, secrets.BASE_KINDS),
                       F.sha2(_span_text(common), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to.

    *vocabulary* is a file of ranks; by default, the multilingual one in the folder TOKENIZER_DIR.
    """
    ranks = bpe.load_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(F.col("ids")).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return _scored(docs, toxicity.toxicity("text", model)["score"], 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    return _scored(docs, quality_model.quality_score("text", model), 0.3)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document and whether it passes them.

    A document of fewer than ten words, or with over a fifth of its words in
    repeated runs, is rejected first; the others go through the cascade.
    """
    docs = read_table(spark, folder, "documents")
    order = quality_rules.cheapest_order(docs)
    counted = docs.select("doc_id", "text", quality_rules.counts("text").alias("c")).select("doc_id", "text", "c.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select("doc_id", *quality_rules.COUNTS, failed.alias("base_failed"),
                          (~failed & quality_rules.passes(F.when(~failed, F.col("text")), order)).alias("kept"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document's text is, learned from all documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 7) == 2)
    model = language_model.train(docs.where(~F.coalesce("held_out", F.lit(False))).select("text"))
    scored = language_model.score_documents(docs, model, keep=("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         F.col("unigram_score").alias("base_score"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each web page."""
    return read_table(spark, folder, "pages").select("page_id", "url", html_layout.page_text("html").alias("text"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates each vector has, its group, and whether it stays as the group's first."""
    found = vector_duplicates.duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
