"""Places of rows in a total order, found without putting all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.sources import lake

#: Rows of narrow tables up to which a side of a join is broadcast.
BROADCAST_ROWS = 100_000


def numbered(rows: DataFrame, *order: str, at: str = "at") -> DataFrame:
    """*rows* with their place from 0 in the order of the columns *order*, NULL first.

    The rows are dealt out by ranges and sorted there; what comes before a
    partition is known from the partitions' counts (one number for each).
    The result is sorted and checkpointed, and rows that tie in all columns
    of *order* get their places in any order.
    """
    lake.shared_dir(rows.sparkSession)
    # The id holds the number of the partition above bit 33 and the row's place in it below.
    local = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_local", local).checkpoint()
    part = F.shiftright("_local", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(at, F.col("_start") + F.col("_local").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_start", "_local"))


def small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A checkpointed *table*, marked for broadcast if it has at most *limit* rows."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table
