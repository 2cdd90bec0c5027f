"""Analytical jobs: estimates, release clusters, collaboration graphs, a play model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.columns import first_artist, match_key
from tracklake.operators import approx, forecast, graph, model, snapshots
from tracklake.plans.daily import chart_snapshot, cross_feed_matches
from tracklake.sources import lake, tables


def approx_artist_track_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated distinct tracks per exact first artist over the whole history."""
    return approx.approx_artist_track_counts(tables.catalog_tracks(spark, lake_dir))


def approx_distinct_tracks_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated distinct catalog tracks per run date, all captures included."""
    return approx.approx_distinct_tracks_by_day(tables.catalog_tracks(spark, lake_dir))


def approx_top_artists_by_plays(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artists holding the largest shares of chart plays across all run dates."""
    return approx.top_artists_by_plays(chart_snapshot(spark, lake_dir))


def approx_popularity_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per artist."""
    return approx.popularity_quantiles(tables.catalog_tracks(spark, lake_dir))


def song_release_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Track ids grouped into songs through shared normalised title and artist, or ISRC."""
    lake.shared_dir(spark)
    cat = tables.catalog_tracks(spark, lake_dir).where(F.col("id").isNotNull())
    keyed = cat.select(
        "id", match_key("name").alias("tk"), match_key(first_artist("name")).alias("ak"),
        F.col("external_ids.isrc").alias("isrc"))
    by_key = graph.star_edges(keyed.where(F.col("tk").isNotNull() & F.col("ak").isNotNull()), ["tk", "ak"], "id")
    by_isrc = graph.star_edges(keyed.where(F.col("isrc").isNotNull()), ["isrc"], "id")
    nodes = keyed.select(F.col("id").alias("node"))
    comps = graph.with_sizes(graph.connected_components(nodes, by_key.unionByName(by_isrc)))
    return comps.select(F.col("node").alias("track_id"), F.col("component").alias("cluster_id"),
                        F.col("size").alias("cluster_size"))


def artist_collaboration_components(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Artists connected through shared credits on catalog records, at any position."""
    lake.shared_dir(spark)
    cat = tables.catalog_tracks(spark, lake_dir)
    ids = F.array_compact(F.col("artists.id"))
    rows = cat.select(ids.alias("ids")).where(F.size("ids") > 0)
    members = rows.select(F.array_min("ids").alias("centre"), F.explode("ids").alias("node"))
    edges = (members.where(F.col("node") != F.col("centre"))
             .select(F.col("node").alias("src"), F.col("centre").alias("dst")).distinct())
    nodes = members.select("node")
    comps = graph.with_sizes(graph.connected_components(nodes, edges))
    return comps.select(F.col("node").alias("artist_id"), F.col("component").alias("component_id"),
                        F.col("size").alias("component_size"))


def popularity_from_plays_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Least-squares fit of catalog popularity on log chart plays over all matches."""
    return model.popularity_from_plays(cross_feed_matches(spark, lake_dir))


def learned_title_matching(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Chart-catalog matches per date beyond exact keys, scored by a learned title similarity."""
    from tracklake.operators.similarity import learned_matches
    from tracklake.plans.daily import catalog_snapshot

    return learned_matches(chart_snapshot(spark, lake_dir), catalog_snapshot(spark, lake_dir),
                           tables.catalog_tracks(spark, lake_dir))


def chart_presence_forecast(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For each catalog song, the probability of being on the newest chart, from earlier run dates alone."""
    chart, catalog = tables.chart_tracks(spark, lake_dir), tables.catalog_tracks(spark, lake_dir)
    target = chart.agg(F.max("dt")).first()[0] or ""
    keys = [match_key("name").alias("track_key")]
    songs = (catalog.where(F.col("dt") < target)
             .select(*keys, match_key(first_artist("name")).alias("artist_key"), "popularity")
             .where(F.col("track_key").isNotNull() & F.col("artist_key").isNotNull())
             .groupBy("track_key", "artist_key").agg(F.avg("popularity").alias("popularity")))
    entries = snapshots.daily_snapshot(chart.where(F.col("dt") < target)).select(
        "dt", *keys, match_key(F.col("artist.name")).alias("artist_key"))
    return forecast.chart_presence(songs, entries, target)
