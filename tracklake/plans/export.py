"""Export jobs: usage tables to search-index documents and bulk files.

The usage tables are published per date to two destinations; each is
then exported as bulk request text written by the executors, with a
status per date and table.  A failure on one table never stops the
other, and the run fails only after every table was tried.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.operators import export, metrics
from tracklake.plans.daily import DEFAULT_AS_OF, formatted_catalog, formatted_chart, usage_destinations
from tracklake.sources import keyed, lake, tables

HOT_TRACKS = "hot_tracks"
ARTIST_METRICS = "artist_track_count_metrics"
USAGE_TABLES = (ARTIST_METRICS, HOT_TRACKS)
ARTIST_DOC_ID = ["dt", "artist_id", "artist_name"]

STATUS_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("docs", T.LongType()),
    T.StructField("error", T.StringType()),
])


class ExportError(RuntimeError):
    """At least one usage table failed to export."""


def dates_of(df: DataFrame) -> list[str]:
    """Distinct run dates of a table; one value per calendar day."""
    return sorted(r["dt"] for r in df.select("dt").distinct().collect())


def build_usage(spark: SparkSession, lake_dir: str, root: str,
                as_of: _dt.datetime = DEFAULT_AS_OF, destinations: int = 1,
                names: tuple[str, ...] = USAGE_TABLES) -> dict[str, str | Exception]:
    """Write the usage tables *names* for every date their inputs allow.

    Artist metrics exist for every date with a catalog snapshot, hot
    tracks for every date with both; a date without rows still gets an
    (empty) snapshot.  Exporting needs one copy, so one destination is
    written unless *destinations* asks for the full two-copy publish.
    Returns the first destination of each table, or the error that kept it
    from being built.
    """
    chart = formatted_chart(spark, lake_dir, as_of)
    catalog = formatted_catalog(spark, lake_dir, as_of)
    chart_days = dates_of(tables.chart_tracks(spark, lake_dir))
    catalog_days = dates_of(tables.catalog_tracks(spark, lake_dir))
    paths = {}
    for name, table, days in [
        (ARTIST_METRICS, metrics.artist_track_count_rows(catalog, as_of), catalog_days),
        (HOT_TRACKS, metrics.hot_track_rows(chart, catalog), sorted(set(chart_days) & set(catalog_days))),
    ]:
        if name in names:
            dests = usage_destinations(root, name)[:destinations]
            try:
                lake.publish(table, dests, days)
                paths[name] = dests[0]
            except Exception as exc:  # the other table is still built
                paths[name] = exc
    return paths


def export_tables(spark: SparkSession, usage: dict[str, str | Exception], dates: list[str], bulk_root: str,
                  as_of: _dt.datetime = DEFAULT_AS_OF,
                  id_cols: dict[str, list[str]] | None = None,
                  transport_factory=None, batch_size: int = 500) -> DataFrame:
    """Export every usage table's dates; one status row per date and table.

    Documents go to bulk files under *bulk_root*, or, with a
    *transport_factory*, are sent from the executors in batches through
    the caller's transport.  status is ``ok`` (with the document count,
    possibly 0) when the date's snapshot exists, ``missing`` when it does
    not and ``failed`` when the table could not be read, written or sent.
    """
    rows = []
    for name, path in usage.items():
        try:
            if isinstance(path, Exception):
                raise path
            present = lake.held_dates(spark, path, dates)
            if present:
                table = lake.read_dated(spark, path, dates=present)
                docs = export.index_documents(table, name, as_of, (id_cols or {}).get(name))
                if transport_factory is None:
                    counts = export.write_bulk(export.bulk_lines(docs), bulk_root, name, present)
                else:
                    export.send_bulk(export.bulk_lines(docs), transport_factory, batch_size)
                    counts = {r["dt"]: r["count"] for r in table.groupBy("dt").count().collect()}
            else:
                counts = {}
            for dt in dates:
                if dt in present:
                    rows.append((dt, name, "ok", int(counts.get(dt, 0)), None))
                else:
                    rows.append((dt, name, "missing", 0, f"no {name} snapshot for {dt}"))
        except Exception as exc:  # one table's failure must not stop the other
            for dt in dates:
                rows.append((dt, name, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def raise_on_failure(status: DataFrame) -> None:
    """Raise an error that names every failed table with its dates and what went wrong."""
    failed = (status.where(F.col("status") == "failed").groupBy("table_name", "error")
              .agg(F.array_join(F.sort_array(F.collect_list("dt")), ", ").alias("dates")).orderBy("table_name").collect())
    if failed:
        raise ExportError("; ".join(f"{r['table_name']} on {r['dates']}: {r['error']}" for r in failed))


def landed_dates(spark: SparkSession, lake_dir: str) -> list[str]:
    chart = tables.chart_tracks(spark, lake_dir).select("dt")
    catalog = tables.catalog_tracks(spark, lake_dir).select("dt")
    return dates_of(chart.unionByName(catalog))


def export_status_report(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per landed date and usage table, whether its export succeeded and its document count."""
    root = out_root or lake.new_lake(spark, "export")
    usage = build_usage(spark, lake_dir, root, as_of)
    return export_tables(spark, usage, landed_dates(spark, lake_dir), f"{root}/index/bulk", as_of)


def usage_documents(spark: SparkSession, usage: dict[str, str], as_of: _dt.datetime,
                    id_cols: dict[str, list[str]] | None = None) -> DataFrame:
    """Documents of every written usage table, in one DataFrame."""
    empty = "index_name string, dt string, document string" + (", doc_id string" if id_cols else "")
    parts = [spark.createDataFrame([], empty)]
    for name, path in usage.items():
        if lake.written_dates(spark, path):
            parts.append(export.index_documents(
                lake.read_dated(spark, path), name, as_of, (id_cols or {}).get(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*out.columns))
    return out


def export_search_documents(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                            as_of: _dt.datetime = DEFAULT_AS_OF, transport_factory=None) -> DataFrame:
    """Index documents of both usage tables; bulk files and statuses are written too.

    With a *transport_factory*, documents are sent through it instead of
    being written to bulk files.
    Fails after trying both tables if either failed.
    """
    root = out_root or lake.new_lake(spark, "export")
    usage = build_usage(spark, lake_dir, root, as_of)
    status = export_tables(spark, usage, landed_dates(spark, lake_dir), f"{root}/index/bulk", as_of,
                           transport_factory=transport_factory)
    status.write.mode("overwrite").parquet(f"{root}/index/status")
    raise_on_failure(status)
    return usage_documents(spark, usage, as_of).select("index_name", "dt", "document")


def send_search_documents(spark: SparkSession, lake_dir: str, transport_factory, out_root: str | None = None,
                          as_of: _dt.datetime = DEFAULT_AS_OF, batch_size: int = 500, pause: float = 0.5) -> DataFrame:
    """Send the documents of both usage tables and return each with its outcome.

    See :func:`tracklake.operators.export.send_documents` for the transport.
    Refused documents are kept in a table of their own (``index/refused``),
    and document counts per usage table, date and outcome in ``index/status``.
    Fails after trying both tables if either failed.
    """
    root = out_root or lake.new_lake(spark, "send")
    outcomes, dates = f"{root}/index/outcomes", landed_dates(spark, lake_dir)
    rows = []
    for name, path in build_usage(spark, lake_dir, root, as_of).items():
        try:
            if isinstance(path, Exception):
                raise path
            if lake.written_dates(spark, path):
                docs = export.index_documents(lake.read_dated(spark, path), name, as_of)
                sent = export.send_documents(docs, transport_factory, batch_size, pause)
                own = f"{outcomes}/index_name={name}"
                sent.drop("index_name").write.mode("overwrite").parquet(own)
                rows += [(r["dt"], name, r["status"], r["count"], None)
                         for r in spark.read.parquet(own).groupBy("dt", "status").count().collect()]
        except Exception as exc:  # one table's failure must not stop the other
            rows += [(dt, name, "failed", 0, f"{type(exc).__name__}: {exc}") for dt in dates]
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    status.write.mode("overwrite").parquet(f"{root}/index/status")
    written = {r["table_name"] for r in status.where(F.col("status") != "failed").select("table_name").distinct().collect()}
    columns = ["index_name", "dt", "document", "status", "attempts"]
    sent = (spark.read.option("basePath", outcomes).parquet(*[f"{outcomes}/index_name={n}" for n in sorted(written)])
            .select(*columns) if written else spark.createDataFrame([], export.SENT))
    sent.where(F.col("status") == "refused").write.mode("overwrite").parquet(f"{root}/index/refused")
    raise_on_failure(status)
    return sent


def bulk_index_file(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bulk request text of both usage tables, written per index and date by the executors."""
    root = out_root or lake.new_lake(spark, "bulk")
    usage = build_usage(spark, lake_dir, root, as_of)
    bulk_path = f"{root}/index/bulk"
    status = export_tables(spark, usage, landed_dates(spark, lake_dir), bulk_path, as_of)
    raise_on_failure(status)
    return export.bulk_lines(usage_documents(spark, usage, as_of))


def idempotent_index_documents(spark: SparkSession, lake_dir: str, out_root: str | None = None,
                               as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Artist metric documents with stable ids, upserted into a keyed index table.

    The id is the JSON array [dt, artist_id, artist_name], unique per
    row, so rerunning a date replaces its documents.  Hot tracks have no
    unique key and get no ids.
    """
    root = out_root or lake.new_lake(spark, "index")
    usage = build_usage(spark, lake_dir, root, as_of, names=(ARTIST_METRICS,))
    if isinstance(usage[ARTIST_METRICS], Exception):
        raise usage[ARTIST_METRICS]
    docs = usage_documents(spark, usage, as_of,
                           {ARTIST_METRICS: ARTIST_DOC_ID})
    out = docs.select("index_name", "doc_id", "document")
    index = keyed.upsert(spark, f"{root}/index/{ARTIST_METRICS}", out, ["doc_id"])
    return index.select("index_name", "doc_id", "document")
