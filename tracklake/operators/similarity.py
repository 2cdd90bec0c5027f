"""Matching chart entries to catalog records beyond exact keys.

Exact matching misses a chart entry titled "Song (Live)" or credited to
"Ana & Bo" when the catalog has "Song" by "Ana".  Candidates are found by
an equi-join on looser keys: the title without bracketed or dashed
version suffixes, and the lead credited artist.  Each candidate's titles
are then compared with a token similarity whose weights are learned
from the catalog itself: a token's weight is its inverse document
frequency over all titles, and words that stand nearly always in version
suffixes, such as "live" or "remastered", cost next to nothing.  So
distinctive words decide, also in titles of one word.

Similarity depends only on the two title strings, so it is computed once
per distinct title pair, never per row pair, and candidate pairs are
only those sharing both loose keys: no pairing across all rows of an
artist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import first_artist, match_key

# Bracketed parts and " - " suffixes that mark a version of a title.
VERSION_SUFFIX = r"\s*[\(\[][^\)\]]*[\)\]]|\s+-\s+.*$"
# Separators after which further credited artists follow.
CREDIT_SEPARATOR = r"(?i)\s*(&|,|\+|/|\bfeat\b\.?|\bft\b\.?|\bfeaturing\b|\bwith\b|\bx\b|\band\b).*$"
# Minimum weighted similarity for a non-exact candidate to count as a match.
MIN_SIMILARITY = 0.5


def title_core(c: Column) -> Column:
    """The title without version parts, or the whole title if nothing else is left of it."""
    core = F.lower(F.trim(F.regexp_replace(F.regexp_replace(c, r"[\t\r\n]+", " "), VERSION_SUFFIX, "")))
    return F.when(core != "", core).otherwise(match_key(c))


def lead_artist(c: Column) -> Column:
    """The first credited artist, or the whole name if it begins like a separator."""
    lead = F.lower(F.trim(F.regexp_replace(c, CREDIT_SEPARATOR, "")))
    return F.when(lead != "", lead).otherwise(match_key(c))


def tokens(c: Column) -> Column:
    """Distinct lower-case word tokens (letters and digits)."""
    return F.array_distinct(F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda t: t != ""))


def token_weights(*feeds: DataFrame) -> DataFrame:
    """(token, weight): smoothed inverse document frequency over the titles of all *feeds*,
    times the share of these titles that have the token outside of version suffixes.

    Words that mark versions, such as "live", may stand in one feed only.
    """
    titled = feeds[0].select(F.col("name").alias("title"))
    for feed in feeds[1:]:
        titled = titled.unionByName(feed.select(F.col("name").alias("title")))
    titled = titled.where(F.col("title").isNotNull()).distinct()
    docs = titled.agg(F.count(F.lit(1))).scalar()
    df = (titled.select(tokens(title_core(F.col("title"))).alias("core"), F.explode(tokens(F.col("title"))).alias("token"))
          .groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.count_if(F.array_contains("core", F.col("token"))).alias("plain")))
    return df.select("token", ((F.log((docs + 1) / (F.col("df") + 1)) + 1) * (F.col("plain") + 1) / (F.col("df") + 1)).alias("weight"))


def title_similarity(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted Jaccard of (chart_title, catalog_title) pairs.

    A token without a weight gets the largest one.
    """
    distinct = pairs.select("chart_title", "catalog_title").distinct()
    a, b = tokens(F.col("chart_title")), tokens(F.col("catalog_title"))
    exploded = distinct.select(
        "chart_title", "catalog_title",
        F.explode(F.array_union(a, b)).alias("token"),
    ).withColumn("shared", F.array_contains(a, F.col("token")) & F.array_contains(b, F.col("token")))
    top = weights.agg(F.max("weight")).scalar()
    weighted = exploded.join(weights, "token", "left").withColumn("w", F.coalesce("weight", top))
    return weighted.groupBy("chart_title", "catalog_title").agg(
        (F.sum(F.when(F.col("shared"), F.col("w")).otherwise(0)) / F.sum("w")).alias("similarity"))


def learned_matches(chart: DataFrame, catalog: DataFrame, catalog_tracks: DataFrame,
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Chart and catalog rows of the same date matched exactly or by learned similarity.

    *chart* and *catalog* are daily snapshots of the landed tables.
    """
    c = chart.select(
        "dt", F.col("pos").alias("chart_pos"), F.col("name").alias("chart_title"),
        F.col("artist.name").alias("chart_artist"),
        match_key("name").alias("c_tk"), match_key(F.col("artist.name")).alias("c_ak"),
        title_core(F.col("name")).alias("tcore"), lead_artist(F.col("artist.name")).alias("acore"))
    k = catalog.select(
        "dt", F.col("id").alias("track_id"), F.col("name").alias("catalog_title"),
        first_artist("name").alias("catalog_artist"),
        match_key("name").alias("k_tk"), match_key(first_artist("name")).alias("k_ak"),
        title_core(F.col("name")).alias("tcore"), lead_artist(first_artist("name")).alias("acore"))
    candidates = c.join(k, ["dt", "tcore", "acore"])
    exact = (F.col("c_tk") == F.col("k_tk")) & (F.col("c_ak") == F.col("k_ak"))
    scored = candidates.join(title_similarity(candidates, token_weights(chart, catalog_tracks)),
                             ["chart_title", "catalog_title"], "left")
    kept = scored.withColumn("exact", F.coalesce(exact, F.lit(False))).where(
        F.col("exact") | (F.col("similarity") >= min_similarity))
    return kept.select(
        "dt", "chart_pos", F.col("chart_title").alias("chart_track_name"),
        F.col("chart_artist").alias("chart_artist_name"), "track_id",
        F.col("catalog_title").alias("catalog_track_name"), F.col("catalog_artist").alias("catalog_artist_name"),
        F.when(F.col("exact"), "exact").otherwise("learned").alias("match_type"),
        F.when(F.col("exact"), F.lit(1.0)).otherwise(F.col("similarity")).alias("similarity"))
