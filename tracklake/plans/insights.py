"""Deeper questions to the lake: what was known when, who belongs together, what changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.columns import first_artist, lenient_long, match_key
from tracklake.operators import breaks, funnels, influence, intervals, itemsets, markets, misspelt, neighbours, sketches
from tracklake.plans.daily import catalog_snapshot, chart_snapshot
from tracklake.sources import lake, tables

SONG = ["track_key", "artist_key"]


def _chart_songs(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"track_key": match_key("name"), "artist_key": match_key(F.col("artist.name"))})


def _catalog_songs(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"track_key": match_key("name"), "artist_key": match_key(first_artist("name"))})


def chart_popularity_as_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every chart entry with the catalog popularity that was known when the chart was taken."""
    records = _catalog_songs(tables.catalog_tracks(spark, lake_dir)).select(*SONG, "fetched_at", "popularity")
    found = intervals.newest_before(_chart_songs(tables.chart_tracks(spark, lake_dir)), records, SONG, "fetched_at", "popularity")
    return found.select("capture_id", "dt", "pos", F.col("name").alias("track_name"), F.col("artist.name").alias("artist_name"),
                        F.col("found_at").alias("catalog_fetched_at"), F.col("found").alias("popularity"))


def charted_track_markets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each charted song and date, the markets where the catalog offered one of its tracks then."""
    charted = _chart_songs(chart_snapshot(spark, lake_dir)).select("dt", *SONG).dropna().distinct()
    tracks = _catalog_songs(tables.catalog_tracks(spark, lake_dir)).select(*SONG, F.col("id").alias("track_id")).dropna().distinct()
    periods = markets.market_periods(markets.all_changes(markets.observed_markets(catalog_snapshot(spark, lake_dir))))
    offered = intervals.holding_periods(charted.join(tracks, SONG), periods.select("track_id", "valid_from", "valid_to", "markets"), ["track_id"])
    found = offered.groupBy("dt", *SONG).agg(
        F.count(F.lit(1)).alias("tracks"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("markets")))).alias("markets"))
    return charted.join(found, ["dt", *SONG], "left").select("dt", *SONG, F.coalesce("tracks", F.lit(0)).alias("tracks"), "markets")


def misspelt_title_matches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Catalog songs that a chart song without a match probably means: one or two characters differ."""
    known = _catalog_songs(tables.catalog_tracks(spark, lake_dir)).select(*SONG).dropna().distinct()
    asked = _chart_songs(tables.chart_tracks(spark, lake_dir)).select(*SONG).dropna().distinct().join(known, SONG, "left_anti")
    return misspelt.misspelt_pairs(asked, known, *SONG).select(
        F.col("track_key").alias("chart_title"), F.col("artist_key").alias("chart_artist"),
        F.col("known_track_key").alias("catalog_title"), F.col("known_artist_key").alias("catalog_artist"), "distance")


def artist_influence(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artists by their place in the network of joint credits."""
    rows = tables.catalog_tracks(spark, lake_dir).select("id", F.array_distinct(F.array_compact("artists.id")).alias("artists"))
    artists = rows.select(F.explode("artists").alias("node"))
    joint = (rows.dropna().withColumn("src", F.explode("artists")).withColumn("dst", F.explode("artists"))
             .where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count_distinct("id").alias("weight")))
    return influence.influence(artists, joint).select(
        F.col("node").alias("artist_id"), F.col("neighbours").alias("collaborators"), "influence")


def distinct_tracks_in_range(spark: SparkSession, lake_dir: str, out_root: str | None = None) -> DataFrame:
    """Estimated distinct catalog tracks between any two run dates, from the stored summaries of the dates."""
    path = lake.table_dir(out_root or lake.new_lake(spark, "sketches"), lake.USAGE, "distinct_track_sketches")
    sketches.store_sketches(tables.catalog_tracks(spark, lake_dir), "id", path)
    return sketches.distinct_in_ranges(spark, path).withColumnRenamed("estimate", "distinct_tracks_estimate")


def event_funnels(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far each user came from viewing to purchase within a day, and when."""
    return funnels.funnels(tables.read_table(spark, lake_dir, "events"))


def frequent_artist_sets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of artists that are credited together on two or more tracks."""
    credits = tables.catalog_tracks(spark, lake_dir).select("id", F.explode("artists.id").alias("artist")).dropna()
    baskets = credits.groupBy("id").agg(F.array_sort(F.collect_set("artist")).alias("items"))
    return itemsets.complete_sets(baskets).select(
        F.col("items").alias("artist_ids"), F.size("items").alias("artists"), F.col("support").alias("tracks"))


def play_count_breaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dates on which a song's chart plays jumped to a lasting new level."""
    rows = _chart_songs(chart_snapshot(spark, lake_dir)).withColumn("plays", lenient_long("playcount"))
    points = (rows.where(F.col("plays") >= 0).dropna(subset=SONG).groupBy(*SONG, "dt").agg(F.log1p(F.max("plays")).alias("value")))
    return breaks.series_breaks(points, SONG, "dt", "value").select(
        *SONG, F.col("at").alias("dt"), F.col("before").alias("prev_dt"), "level_before", "level_after")


def embedding_neighbours(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten most similar items of every item by its vector."""
    return neighbours.nearest(tables.read_table(spark, lake_dir, "embeddings"), "vec_id", "embedding")
