"""Influence in a weighted network: the standing of a random walker who now and then starts anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources import lake

FOLLOW = 0.85
#: Largest relative change of a step at which the values count as settled.
SETTLED = 1e-6
#: Steps between two checkpoints.
STEPS = 4


def influence(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, neighbours, influence) for each of *nodes*; the influences sum to one.

    *links* has (src, dst, weight) in both directions.  A node passes on 85 %
    of its influence by weight and the rest to everyone alike; nodes without links
    pass on all of it to everyone, which gives them one common value in
    closed form.

    The weights are symmetric, so the repeated steps can be mixed by
    Chebyshev's recurrence.  Their error shrinks by 0.56 a step rather than
    by 0.85, which saves three joins of the network in four.
    """
    lake.shared_dir(nodes.sparkSession)
    totals = links.groupBy("src").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("neighbours"))
    shares = links.join(totals, "src").select("src", "dst", (FOLLOW * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    known = nodes.select("node").distinct().join(totals.select(F.col("src").alias("node"), "neighbours"), "node", "left").checkpoint()
    n, linked = known.agg(F.count(F.lit(1)), F.count("neighbours")).first()
    if not n:
        return known.select("node", F.lit(0).cast("long").alias("neighbours"), F.lit(0.0).alias("influence"))
    base = (1 - FOLLOW) / (n - FOLLOW * (n - linked))

    state = known.where(F.col("neighbours").isNotNull()).select("node", F.lit(base / (1 - FOLLOW)).alias("now"), F.lit(0.0).alias("before"))
    mix, change = 1.0, 1.0 if linked else 0.0
    step = 0
    while change > SETTLED:
        for _ in range(STEPS):
            received = shares.join(state.select(F.col("node").alias("src"), "now"), "src").groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("share") * F.col("now")).alias("received"))
            plain = F.col("received") + base
            state = state.join(received, "node").select(
                "node", (F.lit(mix) * (plain - F.col("before")) + F.col("before")).alias("now"), F.col("now").alias("before"))
            step += 1
            mix = 1 / (1 - FOLLOW**2 / 2) if step == 1 else 1 / (1 - FOLLOW**2 * mix / 4)
        state = state.checkpoint()
        change = state.agg(F.max(F.abs(F.col("now") / F.col("before") - 1))).first()[0]
    return known.join(state, "node", "left").select(
        "node", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("now", F.lit(base)).alias("influence"))
