"""Distinct counts over any range of run dates, from one stored sketch for each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.sources import lake

#: Logarithm of a sketch's buckets: a standard error of 0.8 %, in 16 KB at most.
PRECISION = 14


def daily_sketches(rows: DataFrame, value: str) -> DataFrame:
    """(sketch, dt): a mergeable sketch of the distinct values of each date; NULLs don't count."""
    return rows.groupBy("dt").agg(F.hll_sketch_agg(value, F.lit(PRECISION)).alias("sketch")).select("sketch", "dt")


def store_sketches(rows: DataFrame, value: str, path: str) -> None:
    """Replace the stored sketches of the dates that *rows* has; other dates stay as they are."""
    lake.write_dated(daily_sketches(rows, value), path)


def distinct_in_ranges(spark: SparkSession, path: str) -> DataFrame:
    """(from_dt, to_dt, estimate) for each pair of dates, from the sketches stored at *path* alone.

    Each first date gets one running union over the dates after it.
    """
    dates = lake.written_dates(spark, path)
    stored = lake.read_dated(spark, path, schema="sketch binary, dt string")
    begins = F.filter(F.array(*map(F.lit, dates)).cast("array<string>"), lambda d: d <= F.col("dt"))
    upto = Window.partitionBy("from_dt").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return stored.withColumn("from_dt", F.explode(begins)).select(
        "from_dt", F.col("dt").alias("to_dt"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).alias("estimate"))
