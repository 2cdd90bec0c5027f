"""Streaming jobs that keep the lake current as captures arrive.

Each job reads a landed or captured table as a file stream, processes
every micro-batch with checkpointed progress, and returns its result
table once everything available has been processed.  Rerunning a job
with the same output root resumes from its checkpoint; a batch replayed
after a failure rewrites only its own log partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.columns import (
    image_by_height,
    lenient_long,
    match_key,
    first_artist,
    run_day,
)
from tracklake.operators import metrics, snapshots
from tracklake.schemas import CATALOG_TRACKS, CHART_TRACKS, LATE_PAGES, RESPONSES
from tracklake.sources import keyed, lake, responses
from tracklake.sources.tables import BACKFILL_PAGES, CATALOG_RESPONSES, CATALOG_TRACKS as CATALOG_NAME
from tracklake.sources.tables import CHART_RESPONSES, CHART_TRACKS as CHART_NAME
from tracklake.streaming.common import (
    BatchLog,
    read_stream,
    rebuild_dates,
    run_available,
)

# Captures may land this long after their run date and still count.
LATE_CAPTURE_DAYS = 16
LATE_CAPTURE_ALLOWANCE = f"{LATE_CAPTURE_DAYS} days"

CHART_PAGE = ["capture_id", "page_offset"]
CATALOG_PAGE = ["capture_id", "page_offset", "page_limit"]

# Result tables of the jobs, so an empty stream still reads as empty.
CHART_LANDED = ("capture_id bigint, dt string, pos bigint, name string, artist_name string, "
                "playcount string, listeners string")
CHART_LANDED_COLUMNS = ["capture_id", "dt", "pos", "name", "artist_name", "playcount", "listeners"]
CATALOG_LANDED = ("capture_id bigint, dt string, page_offset bigint, item_index bigint, track_id string, "
                  "track_name string, popularity bigint")
CATALOG_LANDED_COLUMNS = ["capture_id", "dt", "page_offset", "item_index", "track_id", "track_name", "popularity"]
DAILY_PLAYS = "dt string, artist_key string, plays bigint, entries bigint"
CHART_EXITS = "track_key string, artist_key string, last_dt string, last_position bigint, dt string"
HOT_TRACKS = ("track_name string, artist_name string, dual_score bigint, playcount bigint, listeners bigint, "
              "country_cnt int, dt string")
FORMATTED_CATALOG = ("dt string, track_id string, track_name string, popularity bigint, artist_id string, "
                     "artist_name string, cover_image string")


def _root(spark: SparkSession, out_root: str | None, name: str) -> str:
    return out_root or lake.new_lake(spark, name)


def _file(name: str) -> str:
    return f"{name}.parquet"


# ---------------------------------------------------------------- chart landing

def chart_landing_view(pages: DataFrame, limit: int = responses.CHART_LIMIT) -> DataFrame:
    """Records of every page's latest copy that parses and holds records, one for each position of a capture.

    A page is retried with the same or another limit, so pages may overlap;
    a position then keeps the record fetched last, of equals that of the
    later page.
    """
    chosen = responses.latest_valid_copies(pages, CHART_PAGE, require_records=responses.CHART)
    recs = responses.unnest_records(chosen, responses.CHART, "i").withColumn(
        "pos", F.col("page_offset") + F.col("i"))
    fields = F.struct("dt", F.col("record.name").alias("name"), F.col("record.artist.name").alias("artist_name"),
                      F.col("record.playcount").alias("playcount"), F.col("record.listeners").alias("listeners"))
    return (recs.where(F.col("pos") < limit).groupBy("capture_id", "pos")
            .agg(F.max_by(fields, F.struct("fetched_at", "page_offset")).alias("r"))
            .select("capture_id", "r.dt", "pos", "r.name", "r.artist_name", "r.playcount", "r.listeners"))


def stream_chart_landing(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                         file_glob: str = _file(CHART_RESPONSES), backfill_glob: str = _file(BACKFILL_PAGES)) -> DataFrame:
    """Land chart pages as they arrive, those collected later included; retried pages replace earlier copies.

    Every arrival without records is kept in the quarantine, also when a later copy of its page is good.
    """
    root = _root(spark, out_root, "stream-chart")
    log = BatchLog(spark, f"{root}/log/chart_pages")
    landed = lake.table_dir(root, lake.RAW, "top_tracks_stream")
    quarantine = BatchLog(spark, lake.table_dir(root, lake.QUARANTINE, "chart_pages_stream"))

    def process(batch: DataFrame, batch_id: int) -> None:
        unusable = batch.where(~responses.holds_records(responses.CHART))
        quarantine.append(responses.classify_pages(unusable, responses.CHART), batch_id)
        dates = log.append(batch, batch_id)
        rebuild_dates(spark, log, dates, chart_landing_view, landed)

    late = read_stream(spark, lake_dir, LATE_PAGES, backfill_glob).where(F.col("feed") == responses.CHART).drop("feed")
    pages = read_stream(spark, lake_dir, RESPONSES, file_glob).unionByName(late)
    run_available(pages, process, f"{root}/checkpoints/chart")
    return lake.read_dated(spark, landed, schema=CHART_LANDED).select(*CHART_LANDED_COLUMNS)


# ---------------------------------------------------------------- catalog landing

def catalog_landing_view(pages: DataFrame, page_size: int = 50, divisor: int = 2) -> DataFrame:
    """Records of each capture's kept pages, each page from its latest valid copy."""
    window = responses.page_window(pages, page_size, divisor).select("capture_id", "page_offset")
    kept = pages.where(F.col("page_limit") == page_size).join(window, ["capture_id", "page_offset"], "left_semi")
    chosen = responses.latest_valid_copies(kept, CATALOG_PAGE, require_records=responses.CATALOG)
    recs = responses.unnest_records(chosen, responses.CATALOG, "item_index")
    return recs.select("capture_id", "dt", "page_offset", "item_index",
                       F.col("record.id").alias("track_id"), F.col("record.name").alias("track_name"),
                       F.col("record.popularity").alias("popularity"))


def stream_catalog_landing(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                           file_glob: str = _file(CATALOG_RESPONSES)) -> DataFrame:
    """Land catalog pages as they arrive, keeping each capture's first-half pages.

    A date is rebuilt whenever one of its pages arrives, so a page seen
    before its capture's count request is judged again once it comes.
    """
    root = _root(spark, out_root, "stream-catalog")
    log = BatchLog(spark, f"{root}/log/catalog_pages")
    landed = lake.table_dir(root, lake.RAW, "track_lists_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        dates = log.append(batch, batch_id)
        rebuild_dates(spark, log, dates, catalog_landing_view, landed)

    run_available(read_stream(spark, lake_dir, RESPONSES, file_glob), process, f"{root}/checkpoints/catalog")
    return lake.read_dated(spark, landed, schema=CATALOG_LANDED).select(*CATALOG_LANDED_COLUMNS)


# ---------------------------------------------------------------- record dedup

def stream_catalog_dedup(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                         file_glob: str = _file(CATALOG_NAME)) -> DataFrame:
    """Append each distinct landed catalog record once, whenever it arrives.

    A batch is compared with what was appended for its run dates before, by a
    SHA-256 of the whole row stored with it.  So the table itself is the
    state: nothing has to stay in memory, and no record comes too late.
    """
    root = _root(spark, out_root, "stream-dedup")
    stream = read_stream(spark, lake_dir, CATALOG_TRACKS, file_glob)
    # JSON text of a timestamp ends at milliseconds.
    row = F.to_json(F.struct(*stream.columns, F.unix_micros("fetched_at").alias("_micros")), {"ignoreNullFields": "false"})
    table = BatchLog(spark, f"{root}/dedup/catalog_tracks")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("row_hash", F.sha2(row, 256)).dropDuplicates(["row_hash"])
        before = table.read([r["dt"] for r in batch.select("dt").distinct().collect()])
        if before is not None:
            # A batch that is repeated after a stop replaces its own rows.
            new = new.join(before.where(F.col("batch") != batch_id).select("row_hash"), "row_hash", "left_anti")
        table.append(new, batch_id)

    run_available(stream, process, f"{root}/checkpoints/dedup")
    found = table.read()
    return (spark.createDataFrame([], CATALOG_TRACKS) if found is None else found).select(
        "capture_id", "dt", "fetched_at", "id", "name", "popularity", "available_markets")


# ---------------------------------------------------------------- artist track counts

def stream_artist_track_counts(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                               file_glob: str = _file(CATALOG_NAME)) -> DataFrame:
    """Exact distinct track counts per first artist, updated every batch.

    Distinct (artist, track) pairs are kept in checkpointed state, so a
    repeated record or capture never raises a count; each batch's changed
    counts are merged into a table keyed by artist.  Merging them again after
    a stop changes nothing.
    """
    root = _root(spark, out_root, "stream-artist-counts")
    pairs = read_stream(spark, lake_dir, CATALOG_TRACKS, file_glob).select(
        first_artist("id").alias("artist_id"), first_artist("name").alias("artist_name"),
        F.col("id").alias("track_id"))
    counts = (pairs.dropDuplicates(["artist_id", "artist_name", "track_id"])
              .groupBy("artist_id", "artist_name").agg(F.count("track_id").alias("track_count")))
    table = lake.table_dir(root, lake.USAGE, "artist_track_counts_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(spark, table, batch, ["artist_id", "artist_name"])

    run_available(counts, process, f"{root}/checkpoints/artist_counts", output_mode="update", stateful=True)
    current = keyed.read_current(spark, table)
    return spark.createDataFrame([], "artist_id string, artist_name string, track_count bigint") if current is None else current


# ---------------------------------------------------------------- daily artist plays

def daily_plays_view(updates: DataFrame) -> DataFrame:
    """Per date, the totals of the latest capture, from logged group updates."""
    current = updates.groupBy("dt", "capture_id", "artist_key").agg(
        F.max_by(F.struct("plays", "entries", "last_fetched"), "batch").alias("v"))
    flat = current.select("dt", "capture_id", "artist_key", "v.*")
    keep = snapshots.latest_captures(flat.withColumnRenamed("last_fetched", "fetched_at")).select("dt", "capture_id")
    return flat.join(keep, ["dt", "capture_id"], "left_semi").select("dt", "artist_key", "plays", "entries")


def stream_daily_artist_plays(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                              file_glob: str = _file(CHART_NAME)) -> DataFrame:
    """Per date and artist, play totals of the capture that counts, kept current.

    Totals per (date, capture, artist) are streaming state; a watermark
    on the run date lets captures land up to 15 days late and then frees
    their state.  Changed groups are logged per batch and the dates they
    touch are rebuilt, so a rerun capture replaces a stopped run's totals.
    """
    root = _root(spark, out_root, "stream-plays")
    rows = read_stream(spark, lake_dir, CHART_TRACKS, file_glob).select(
        "dt", "capture_id", "fetched_at",
        run_day("dt").cast("timestamp").alias("run_ts"),
        match_key(F.col("artist.name")).alias("artist_key"),
        lenient_long("playcount").alias("plays"))
    totals = (rows.withWatermark("run_ts", LATE_CAPTURE_ALLOWANCE)
              .groupBy("run_ts", "dt", "capture_id", "artist_key")
              .agg(F.try_sum("plays").alias("plays"), F.count(F.lit(1)).alias("entries"),
                   F.max("fetched_at").alias("last_fetched")))
    log = BatchLog(spark, f"{root}/log/plays")
    table = lake.table_dir(root, lake.USAGE, "daily_artist_plays")

    def process(batch: DataFrame, batch_id: int) -> None:
        dates = log.append(batch.drop("run_ts"), batch_id)
        rebuild_dates(spark, log, dates, daily_plays_view, table)

    run_available(totals, process, f"{root}/checkpoints/plays", output_mode="update", stateful=True)
    return lake.read_dated(spark, table, schema=DAILY_PLAYS).select("dt", "artist_key", "plays", "entries")


# ---------------------------------------------------------------- chart exits

def chart_exits(entries: DataFrame, steps: list[tuple[str, str]]) -> DataFrame:
    """Songs on the chart of one date but not of the next, for each (date, next date) of *steps*.

    *entries* are the rows of the dates' captures with ``track_key``, ``artist_key`` and ``pos``.
    """
    songs = (snapshots.daily_snapshot(entries).dropna(subset=["track_key", "artist_key"])
             .groupBy("dt", "track_key", "artist_key").agg((F.min("pos") + 1).alias("last_position")))
    pairs = F.broadcast(entries.sparkSession.createDataFrame(steps, "last_dt string, dt string"))  # a row for each date
    before = songs.withColumnRenamed("dt", "last_dt").join(pairs, "last_dt")
    return before.join(songs, ["dt", "track_key", "artist_key"], "left_anti").select(
        "track_key", "artist_key", "last_dt", "last_position", "dt")


def stream_chart_exits(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                       file_glob: str = _file(CHART_NAME)) -> DataFrame:
    """Report each song that left the chart, once no late capture can change that any more.

    A date is closed when a row arrives that was fetched 16 days or more after
    it; rows of a date that come that late no longer count.  A closed date's exits are written
    once as its partition, also if there are none, and what is written shows a
    restarted stream where to go on.
    """
    root = _root(spark, out_root, "stream-exits")
    log, table = BatchLog(spark, f"{root}/log/chart"), lake.table_dir(root, lake.USAGE, "chart_exits")
    rows = read_stream(spark, lake_dir, CHART_TRACKS, file_glob).select(
        "dt", "capture_id", "fetched_at", "pos", match_key("name").alias("track_key"), match_key(F.col("artist.name")).alias("artist_key"))
    fetched_on = F.floor(F.unix_micros("fetched_at") / 86_400_000_000)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.where(fetched_on < F.unix_date(run_day("dt")) + LATE_CAPTURE_DAYS), batch_id)
        newest = batch.agg(F.date_format(F.date_from_unix_date(F.max(fetched_on).cast("int") - LATE_CAPTURE_DAYS), "yyyyMMdd")).first()[0]
        closed = [d for d in lake.written_dates(spark, log.path) if newest and d <= newest]
        done = set(lake.held_dates(spark, table, closed))
        steps = [(last, day) for last, day in zip(closed, closed[1:]) if day not in done]
        if steps:
            exits = chart_exits(log.read(sorted({d for step in steps for d in step})), steps)
            days = [day for _, day in steps]
            lake.write_dated_counted(exits, table, days)
            lake.ensure_dates(spark, exits.schema, table, days)

    run_available(rows, process, f"{root}/checkpoints/exits")
    return lake.read_dated(spark, table, schema=CHART_EXITS).select("dt", "track_key", "artist_key", "last_dt", "last_position")


# ---------------------------------------------------------------- hot tracks

FEED_ROW = ["feed", "dt", "capture_id", "fetched_at", "track_name", "artist_name", "playcount", "listeners",
            "popularity", "duration_ms", "album_name", "album_id", "available_markets"]


def _chart_feed(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.lit("chart").alias("feed"), "dt", "capture_id", "fetched_at",
        F.col("name").alias("track_name"), F.col("artist.name").alias("artist_name"),
        lenient_long("playcount").alias("playcount"), lenient_long("listeners").alias("listeners"),
        F.lit(None).cast("long").alias("popularity"), F.lit(None).cast("long").alias("duration_ms"),
        F.lit(None).cast("string").alias("album_name"), F.lit(None).cast("string").alias("album_id"),
        F.lit(None).cast("array<string>").alias("available_markets"))


def _catalog_feed(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.lit("catalog").alias("feed"), "dt", "capture_id", "fetched_at",
        F.col("name").alias("track_name"), first_artist("name").alias("artist_name"),
        F.lit(None).cast("long").alias("playcount"), F.lit(None).cast("long").alias("listeners"),
        "popularity", "duration_ms", F.col("album.name").alias("album_name"),
        F.col("album.id").alias("album_id"), "available_markets")


def hot_tracks_view(logged: DataFrame) -> DataFrame:
    """Hot tracks of the logged dates from each feed's capture that counts."""
    chart = snapshots.daily_snapshot(logged.where(F.col("feed") == "chart"))
    catalog = snapshots.daily_snapshot(logged.where(F.col("feed") == "catalog"))
    return metrics.hot_track_rows(chart, catalog)


def stream_hot_tracks(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                      chart_glob: str = _file(CHART_NAME), catalog_glob: str = _file(CATALOG_NAME)) -> DataFrame:
    """Each date's hot tracks, kept current as either feed's captures arrive.

    Both feeds flow through one stream, so one batch sees whatever
    arrived from either; every touched date is rebuilt from the log, which
    retracts the matches of superseded captures.
    """
    root = _root(spark, out_root, "stream-hot")
    stream = _chart_feed(read_stream(spark, lake_dir, CHART_TRACKS, chart_glob)).unionByName(
        _catalog_feed(read_stream(spark, lake_dir, CATALOG_TRACKS, catalog_glob)))
    log = BatchLog(spark, f"{root}/log/feeds")
    table = lake.table_dir(root, lake.USAGE, "hot_tracks_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        rebuild_dates(spark, log, log.append(batch, batch_id), hot_tracks_view, table)

    run_available(stream, process, f"{root}/checkpoints/hot")
    return lake.read_dated(spark, table, schema=HOT_TRACKS).select("dt", *metrics.HOT_TRACK_COLUMNS)


# ---------------------------------------------------------------- formatted catalog

def formatted_catalog_view(logged: DataFrame) -> DataFrame:
    """Formatted rows of each logged date's capture that counts."""
    return snapshots.daily_snapshot(logged).select(
        "dt", "track_id", "track_name", "popularity", "artist_id", "artist_name", "cover_image")


def stream_formatted_catalog(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                             file_glob: str = _file(CATALOG_NAME)) -> DataFrame:
    """Format catalog captures as they land; a newer capture replaces its date."""
    root = _root(spark, out_root, "stream-format")
    stream = read_stream(spark, lake_dir, CATALOG_TRACKS, file_glob).select(
        "dt", "capture_id", "fetched_at",
        F.col("id").alias("track_id"), F.col("name").alias("track_name"), "popularity",
        first_artist("id").alias("artist_id"), first_artist("name").alias("artist_name"),
        image_by_height("album.images", 300).alias("cover_image"))
    log = BatchLog(spark, f"{root}/log/catalog")
    table = lake.table_dir(root, lake.FORMATTED, "track_lists_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        rebuild_dates(spark, log, log.append(batch, batch_id), formatted_catalog_view, table)

    run_available(stream, process, f"{root}/checkpoints/format")
    return lake.read_dated(spark, table, schema=FORMATTED_CATALOG).select(
        "dt", "track_id", "track_name", "popularity", "artist_id", "artist_name", "cover_image")
