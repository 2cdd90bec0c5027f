"""A keyed table on shared storage that supports merges (upserts).

Parquet files cannot be updated in place, so every merge writes a new
version folder ``v=<n>`` next to the old ones and readers use the newest
complete version (one holding Spark's ``_SUCCESS`` marker).  A merge that
dies half-way leaves an incomplete folder that nobody reads, and the
next attempt writes its own version, so a rerun can never duplicate or
lose rows.  Old versions stay readable for audits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's complete versions, ascending."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version:08d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version, or None for a table never written."""
    versions = complete_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


def _all_versions(spark: SparkSession, path: str) -> list[int]:
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(int(s.getPath().getName()[2:]) for s in fs.listStatus(jpath)
                  if s.isDirectory() and s.getPath().getName().startswith("v="))


def merge(spark: SparkSession, path: str, updates: DataFrame,
          combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Write ``combine(current, updates)`` as the table's next version.

    The new version's plan reads the previous version's files, which stay
    untouched, so no lineage has to be cut before writing.
    """
    current = read_current(spark, path)
    merged = combine(current, updates)
    existing = _all_versions(spark, path)
    nxt = (existing[-1] + 1) if existing else 1
    merged.write.mode("errorifexists").parquet(version_path(path, nxt))
    return spark.read.parquet(version_path(path, nxt))


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace rows whose *key* appears in *updates*, add the others; NULL equals NULL in a key.

    Applying the same updates twice gives the same table as applying
    them once.
    """
    def combine(current: DataFrame | None, new: DataFrame) -> DataFrame:
        if current is None:
            return new
        changed = new.select(*[F.col(k).alias(f"_{k}") for k in key])
        kept = current.join(changed, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]), "left_anti")
        return kept.unionByName(new)

    return merge(spark, path, updates, combine)
