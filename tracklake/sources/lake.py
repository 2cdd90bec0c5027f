"""The dated lake: raw JSON, formatted and usage layers on shared storage.

Layout: ``<root>/<layer>/<group>/<table>/dt=<yyyyMMdd>/part-*``.  Every
write replaces only the dates present in the written DataFrame (dynamic
partition overwrite), so a rerun of one date never touches another and a
retried task or stage rewrites its own files instead of adding copies.
A date that must become empty is rewritten explicitly with zero rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layers of the lake, and the feed group each table is filed under.
RAW, FORMATTED, USAGE, INDEX, QUARANTINE = "raw", "formatted", "usage", "index", "quarantine"
TABLE_GROUPS = {
    "top_tracks": "chart",
    "track_lists": "catalog",
    "hot_tracks": "combined",
    "artist_track_count_metrics": "combined",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    It is the session's checkpoint directory.  Only in a local session that
    has none is a private folder created and registered as the checkpoint
    directory; on a cluster, executors wouldn't see it, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        current = tempfile.mkdtemp(prefix="tracklake-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_lake(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named lake root inside the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_dir(root: str, layer: str, table: str) -> str:
    group = TABLE_GROUPS.get(table, "misc")
    return f"{root.rstrip('/')}/{layer}/{group}/{table}"


def date_dir(path: str, dt: str) -> str:
    return f"{path.rstrip('/')}/dt={dt}"


def write_dated(df: DataFrame, path: str, fmt: str = "parquet", rebalance: bool = False, **options) -> None:
    """Write *df* partitioned by ``dt``, replacing only the dates it holds.

    By default each task writes the dates it holds, with no extra
    shuffle: landed captures arrive date by date, so scan tasks of a
    projection see few dates each, and aggregated or sorted outputs are
    already grouped by their shuffle.  With *rebalance* the rows are
    first redistributed by date with Spark's rebalance hint (adaptive
    execution splits a large date over several tasks and merges small
    ones), for small inputs that mix many dates, such as stream
    micro-batches.
    """
    if rebalance:
        df = df.hint("rebalance", "dt")
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .options(**options)
       .partitionBy("dt")
       .format(fmt)
       .save(path))


def _file_system(spark: SparkSession, path: str):
    """The file system of *path* and a function that makes its path objects."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new


def held_dates(spark: SparkSession, path: str, dates: list[str]) -> list[str]:
    """Those of *dates* that have a folder in a dated table; no other date is looked at."""
    fs, new = _file_system(spark, path)
    return [d for d in sorted(set(dates)) if fs.exists(new(date_dir(path, d)))]


def _files(spark: SparkSession, path: str, dates: list[str]) -> dict[str, set[str]]:
    """Names of the data files in each date's folder; no other date is looked at."""
    fs, new = _file_system(spark, path)
    out: dict[str, set[str]] = {d: set() for d in dates}
    for d in held_dates(spark, path, dates):
        names = [status.getPath().getName() for status in fs.listStatus(new(date_dir(path, d)))]
        out[d] = {n for n in names if n.startswith("part-")}
    return out


def replace_dates(df: DataFrame, path: str, dates: list[str], fmt: str = "parquet",
                  rebalance: bool = False, **options) -> None:
    """Make *df* the content of *dates* in a dated table.

    A date for which *df* has no rows is left out by the dynamic overwrite.
    It shows by still holding the files from before, and is then emptied, so
    a rerun never keeps what an earlier run produced.
    """
    spark = df.sparkSession
    before = _files(spark, path, dates)
    write_dated(df, path, fmt, rebalance, **options)
    for dt, names in _files(spark, path, dates).items():
        if names and names == before[dt]:
            write_empty_date(spark, df.schema, path, dt, fmt)


def write_dated_counted(df: DataFrame, path: str, dates: list[str], fmt: str = "parquet",
                        rebalance: bool = False, **options) -> dict[str, int]:
    """Make *df* the content of *dates* in a dated table; returns the rows of each, counted in the written files."""
    replace_dates(df, path, dates, fmt, rebalance, **options)
    return count_dates(df.sparkSession, {path: fmt}, dates)[path]


def clear_dates(spark: SparkSession, path: str, dates: list[str]) -> None:
    """Empty those of *dates* that a dated Parquet table holds."""
    present = held_dates(spark, path, dates)
    if present:
        schema = read_dated(spark, path, dates=present).schema
        for dt in present:
            write_empty_date(spark, schema, path, dt)


def count_dates(spark: SparkSession, formats: dict[str, str], dates: list[str]) -> dict[str, dict[str, int]]:
    """Rows per date of *dates* in each dated table, 0 for dates it lacks; *formats* maps paths to file formats.

    One grouped pass over the files of all tables.
    """
    counts = {path: dict.fromkeys(dates, 0) for path in formats}
    parts = []
    for path, fmt in formats.items():
        present = held_dates(spark, path, dates)
        if present:
            parts.append(spark.read.format(fmt).schema("dt string").option("basePath", path)
                         .load([date_dir(path, d) for d in present]).select(F.lit(path).alias("path"), "dt"))
    if parts:
        for r in reduce(DataFrame.unionByName, parts).groupBy("path", "dt").count().collect():
            counts[r["path"]][str(r["dt"])] = int(r["count"])
    return counts


def write_empty_date(spark: SparkSession, schema: T.StructType, path: str, dt: str,
                     fmt: str = "parquet") -> None:
    """Rewrite one date with zero rows.

    A dynamic overwrite with no rows would leave the old date in place,
    so the date's own folder is overwritten instead.
    """
    fields = [f for f in schema.fields if f.name != "dt"]
    spark.createDataFrame([], T.StructType(fields)).write.mode("overwrite").format(fmt).save(date_dir(path, dt))


def read_dated(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None, dates: list[str] | None = None, **options) -> DataFrame:
    """Read a dated table, or only *dates* of it; ``dt`` comes back as STRING text.

    With *schema* (the written DataFrame's) a table that holds no date
    yet reads as empty instead of failing schema inference.  With *dates*,
    the folders of other dates aren't even listed.
    """
    present = written_dates(spark, path) if dates is None else held_dates(spark, path, dates)
    where = path if dates is None else [date_dir(path, d) for d in present]
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if schema is not None:
        schema = T.StructType([f for f in schema.fields if f.name != "dt"] + [T.StructField("dt", T.StringType())])
        if not present:
            return spark.createDataFrame([], schema)
        return spark.read.format(fmt).options(**options).schema(schema).option("basePath", path).load(where)
    df = spark.read.format(fmt).options(**options).option("basePath", path).load(where)
    return df.withColumn("dt", F.col("dt").cast("string"))


def read_date(spark: SparkSession, path: str, dt: str, fmt: str = "parquet",
              schema: T.StructType | None = None, **options) -> DataFrame:
    """Read one date's folder; a date never written raises an error.

    Filtering the table root on a missing date would return zero rows
    and hide the gap, so the date's folder is read directly.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(T.StructType([f for f in schema.fields if f.name != "dt"]))
    return reader.load(date_dir(path, dt)).withColumn("dt", F.lit(dt))


def write_raw(df: DataFrame, path: str) -> None:
    """Land records as UTF-8 JSON Lines per date, NULL fields written as null."""
    write_dated(df, path, fmt="json", ignoreNullFields="false", encoding="UTF-8")


def read_raw(spark: SparkSession, path: str, schema: T.StructType, multiline: bool,
             dates: list[str] | None = None) -> DataFrame:
    """Read landed JSON, or only *dates* of it, with a declared schema; malformed text raises.

    *multiline* must be stated: JSON Lines read as multi-line JSON would
    silently return only the first record.
    """
    full = T.StructType([f for f in schema.fields if f.name != "dt"] + [T.StructField("dt", T.StringType())])
    return (spark.read.schema(full)
            .option("mode", "FAILFAST")
            .option("multiLine", multiline)
            .option("basePath", path)
            .json(path if dates is None else [date_dir(path, d) for d in dates]))


def written_dates(spark: SparkSession, path: str) -> list[str]:
    """Dates that have a folder in a dated table, empty ones included.

    Listing folders costs one metadata call and reads no data.
    """
    fs, new = _file_system(spark, path)
    if not fs.exists(new(path)):
        return []
    return sorted(s.getPath().getName()[3:] for s in fs.listStatus(new(path))
                  if s.isDirectory() and s.getPath().getName().startswith("dt="))


def ensure_dates(spark: SparkSession, schema: T.StructType, path: str, dates: list[str] | None,
                 fmt: str = "parquet") -> None:
    """Give every date of *dates* a folder, writing zero rows where none was written.

    A date whose inputs exist but yield no rows must still read as an
    empty snapshot rather than a missing one.
    """
    if not dates:
        return
    present = set(held_dates(spark, path, dates))
    for dt in sorted(set(dates) - present):
        write_empty_date(spark, schema, path, dt, fmt)


def publish(df: DataFrame, destinations: list[str], dates: list[str] | None = None) -> None:
    """Write one usage table to several destinations, computing it once.

    The first destination is written from the plan; the others are
    copies of those files, so the metric is never recomputed and every
    copy holds identical content.  Each date of *dates* ends up with a
    folder in every destination, empty if it has no rows.
    """
    spark = df.sparkSession
    first, *rest = destinations
    replace_dates(df, first, dates or [])
    ensure_dates(spark, df.schema, first, dates)
    if rest:
        days = written_dates(spark, first) if dates is None else held_dates(spark, first, dates)
        if days:
            copied = spark.read.schema(df.schema).option("basePath", first).parquet(
                *[date_dir(first, d) for d in days]).withColumn("dt", F.col("dt").cast("string"))
        else:
            copied = df.limit(0)
        for dest in rest:
            replace_dates(copied, dest, days)
            ensure_dates(spark, df.schema, dest, days)
