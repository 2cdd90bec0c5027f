"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

All of them are mergeable sketches or sums that Spark combines map-side,
so one pass over the rows suffices and a hot key is reduced inside each
task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import first_artist, lenient_long, match_key

# Relative standard deviation asked of HyperLogLog++; five deviations
# stay well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_artist_track_counts(catalog_tracks: DataFrame) -> DataFrame:
    """Estimated distinct track ids per exact first artist, over every row."""
    rows = catalog_tracks.select(first_artist("id").alias("artist_id"), first_artist("name").alias("artist_name"), "id")
    return rows.groupBy("artist_id", "artist_name").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("track_count_estimate"))


def approx_distinct_tracks_by_day(catalog_tracks: DataFrame) -> DataFrame:
    """Per run date, exact row count and estimated distinct track ids."""
    return catalog_tracks.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_tracks_estimate"))


def top_artists_by_plays(chart_snapshot: DataFrame, share: float = 0.015) -> DataFrame:
    """Artists whose plays reach *share* of all plays of named artists.

    Per-artist sums combine map-side in one pass; the grand total is a
    scalar subquery over those sums, evaluated once and used as a
    constant, so no row is joined to it and nothing is collected.  The
    sums are exact, which meets any error bound an estimate would.
    """
    plays = (chart_snapshot.select(match_key(F.col("artist.name")).alias("artist_key"),
                                   lenient_long("playcount").alias("plays"))
             .where(F.col("artist_key").isNotNull()))
    per_artist = plays.groupBy("artist_key").agg(F.try_sum("plays").alias("plays_estimate"))
    total = per_artist.agg(F.try_sum("plays_estimate")).scalar()
    return per_artist.where(F.col("plays_estimate") >= F.lit(share) * total).select(
        "artist_key", F.col("plays_estimate").cast("long"))


def popularity_quantiles(catalog_tracks: DataFrame) -> DataFrame:
    """Per first-artist id: row count and approximate median and 90th percentile."""
    rows = catalog_tracks.select(first_artist("id").alias("artist_id"), "popularity").where(
        F.col("artist_id").isNotNull() & F.col("popularity").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("artist_id", "n", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"))
