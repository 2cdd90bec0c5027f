"""Taking rows out of a table of texts by the decisions of an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.sources import lake

#: Keys (8 bytes each) up to which a list of rows is broadcast; longer lists are joined by a shuffle.
BROADCAST_KEYS = 500_000


def row_key(doc_id: str, text: str) -> Column:
    """A 64-bit key of a row's id and text, equal only for rows that share both."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def _listed(keys: DataFrame) -> tuple[DataFrame, int]:
    """The distinct keys, computed once and marked for broadcast if they are few enough."""
    lake.shared_dir(keys.sparkSession)
    keys = keys.select(F.col("row_key").alias("_row_key")).distinct().checkpoint()
    n = keys.count()
    return (F.broadcast(keys) if n <= BROADCAST_KEYS else keys), n


def without_rows(docs: DataFrame, keys: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """*docs* without the rows whose key is in ``keys.row_key``, all columns kept."""
    listed, n = _listed(keys)
    if not n:
        return docs
    return docs.withColumn("_row_key", row_key(doc_id, text)).join(listed, "_row_key", "left_anti").drop("_row_key")


def one_of_repeats(docs: DataFrame, keys: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """*docs* with one row for each key of ``keys.row_key``; rows of other keys stay as they are.

    Only the rows of the listed keys are shuffled.
    """
    listed, n = _listed(keys)
    if not n:
        return docs
    rows = docs.withColumn("_row_key", row_key(doc_id, text))
    one = rows.join(listed, "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return rows.join(listed, "_row_key", "left_anti").unionByName(one).drop("_row_key")
