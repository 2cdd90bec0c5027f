"""From raw documents to token ids, stage by stage.

Each stage of :data:`STAGES` takes (spark, docs, folder), where *folder*
holds the tables that the stage learns from or compares with, and works on
all that the stage before it kept.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import bpe, decontamination, quality_model, rows, secrets, simhash
from tracklake.llm.queries import VOCABULARY
from tracklake.sources import lake
from tracklake.sources.tables import read_table

#: Documents with a lower probability of good quality go.
LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_model.quality_score("text", model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = decontamination.benchmark_overlap(docs, read_table(spark, folder, "benchmark"))
    return rows.without_rows(docs, found.where(F.col("n_hit") > 0))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of each document."""
    ranks = bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = bpe.encode_documents(docs.select("doc_id", "text"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of *folder*; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    out = lake.new_lake(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
