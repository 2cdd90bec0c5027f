"""Joins in time: the newest record before a moment, and the period that holds a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.columns import run_day


def newest_before(rows: DataFrame, records: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """Add ``found_at`` and ``found`` to *rows*: time and largest *value* of the newest earlier record.

    Only *records* with equal *keys* (NULL equals nothing) from strictly before
    the row count; without one, both columns are NULL.  Times are looked up
    once for each key, however many rows and records share them, so a
    frequent key costs as much as it has different times.
    """
    known = records.dropna(subset=keys).groupBy(*keys, time).agg(F.max(value).alias("found"))
    asked = rows.dropna(subset=keys).select(*keys, time).distinct()
    # At equal times the question comes before the record.
    line = asked.select(*keys, time, F.lit(0).alias("kind"), F.lit(None).cast(known.schema["found"].dataType).alias("found")).unionByName(
        known.select(*keys, time, F.lit(1).alias("kind"), "found"))
    before = Window.partitionBy(*keys).orderBy(time, "kind").rowsBetween(Window.unboundedPreceding, -1)
    record = F.when(F.col("kind") == 1, F.struct(F.col(time).alias("at"), "found"))
    answers = line.withColumn("record", F.last(record, ignorenulls=True).over(before)).where(F.col("kind") == 0)
    return rows.join(answers.select(*keys, time, F.col("record.at").alias("found_at"), "record.found"), [*keys, time], "left")


def _month(day):
    return F.trunc(run_day(day), "month")


def holding_periods(rows: DataFrame, periods: DataFrame, keys: list[str]) -> DataFrame:
    """Each of *rows* with each period of equal *keys* that holds its date ``dt``.

    A period holds the dates from ``valid_from`` up to before ``valid_to``,
    or all later ones where that is NULL.  Rows and periods meet month by
    month, so neither long histories nor frequent keys are compared date
    by date with all their periods.
    """
    last = F.broadcast(rows.agg(F.max("dt").alias("last")))  # one row
    until = F.least(F.coalesce("valid_to", "last"), "last")
    spread = (periods.join(last, F.col("valid_from") <= F.col("last"))
              .withColumn("month", F.explode(F.sequence(_month("valid_from"), _month(until), F.expr("interval 1 month")))))
    return (rows.withColumn("month", _month("dt")).join(spread.drop("last"), [*keys, "month"])
            .where((F.col("valid_from") <= F.col("dt")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("dt"))))
            .drop("month"))
