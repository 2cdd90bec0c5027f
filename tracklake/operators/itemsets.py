"""Sets of items that occur together, each with all the items it implies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources import lake


def complete_sets(baskets: DataFrame, least: int = 2) -> DataFrame:
    """(items, support): the sets of two or more items that *least* baskets share and no further item joins.

    *baskets* has a column ``items`` of distinct items in order.  Equal
    baskets count as one row with a number.  The search begins with the pairs inside baskets;
    each seed grows to the items that all its baskets hold, and each set found
    is tried with one item more, until no new seed is frequent.
    """
    lake.shared_dir(baskets.sparkSession)
    groups = baskets.where(F.size("items") > 1).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    pairs = groups.withColumn("a", F.explode("items")).withColumn("b", F.explode("items")).where(F.col("a") < F.col("b"))
    seeds = pairs.select(F.array("a", "b").alias("seed"), "items", "n").checkpoint()
    found = None
    while not seeds.isEmpty():
        support = seeds.groupBy("seed").agg(F.sum("n").alias("support")).where(F.col("support") >= least)
        held = (seeds.withColumn("item", F.explode("items")).groupBy("seed", "item").agg(F.sum("n").alias("held"))
                .join(support, "seed").where(F.col("held") == F.col("support")))
        grown = held.groupBy("seed", "support").agg(F.array_sort(F.collect_list("item")).alias("set")).checkpoint()
        # Several seeds may grow to one set; one of them goes on.
        new = grown.groupBy("set", "support").agg(F.min("seed").alias("seed"))
        if found is not None:
            new = new.join(found, "set", "left_anti")
        new = new.select("set", "support", "seed").checkpoint()
        found = new.select("set", "support") if found is None else found.unionByName(new.select("set", "support")).checkpoint()
        rest = seeds.join(new.select("seed", "set"), "seed").withColumn("more", F.explode(F.array_except("items", "set")))
        seeds = rest.select(F.array_sort(F.concat("set", F.array("more"))).alias("seed"), "items", "n").distinct().checkpoint()
    if found is None:
        return groups.select("items", F.col("n").alias("support")).limit(0)
    return found.select(F.col("set").alias("items"), "support")
