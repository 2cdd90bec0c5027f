"""How far users come through a sequence of steps within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = ("view", "click", "signup", "purchase")
DAY = 24 * 3600 * 1_000_000


def funnels(events: DataFrame, steps: tuple[str, ...] = STEPS, within: int = DAY) -> DataFrame:
    """(user_id, steps, reached_at) for each user with the first of *steps*.

    A chain has one event for each of the first k steps, each strictly later
    than the one before and the last at most *within* microseconds after the
    first.  ``steps`` is the largest k and ``reached_at`` the earliest end of
    such a chain.  Rows with a NULL user, time or type are ignored.

    A chain ends in the stretch of time after the one it begins in at the
    latest.  Events are therefore searched by user and pair of stretches, and
    a very active user is spread over many tasks.
    """
    rows = events.select("user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("t"), "event_type").where(
        F.col("event_type").isin(*steps)).dropna().distinct()
    stretch = F.floor(F.col("t") / within)
    rows = rows.withColumn("begin", F.explode(F.array(stretch, stretch - 1)))
    # Backwards in time, everything strictly later comes first.
    later = Window.partitionBy("user_id", "begin").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    chain = F.array(F.col("t"))
    for step, following in reversed(list(zip(steps, steps[1:]))):
        # The earliest next event has the earliest chain behind it.
        rows = rows.withColumn(f"from_{following}", F.min(F.when(F.col("event_type") == following, chain)).over(later))
        chain = F.concat(F.array("t"), F.coalesce(f"from_{following}", F.array().cast("array<long>")))
    chains = rows.where((F.col("event_type") == steps[0]) & (stretch == F.col("begin"))).select("user_id", "t", chain.alias("chain"))
    in_time = F.filter("chain", lambda x: x <= F.col("t") + within)
    best = chains.select("user_id", in_time.alias("chain")).groupBy("user_id").agg(
        F.min(F.struct((-F.size("chain")).alias("missing"), F.element_at("chain", -1).alias("end"))).alias("best"))
    return best.select("user_id", (-F.col("best.missing")).cast("int").alias("steps"), F.timestamp_micros("best.end").alias("reached_at"))
