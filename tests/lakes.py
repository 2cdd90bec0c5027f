"""Builders of small lake directories from hand-written records.

All names, ids and counts used with these builders are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tracklake.schemas import CATALOG_RECORD, CHART_RECORD, RESPONSES

AT = dt.datetime(2025, 3, 3, 4, 0, tzinfo=dt.timezone.utc)


def _records(spark: SparkSession, records: list[dict], schema):
    lines = [json.dumps(r) for r in records]
    rdd_free = spark.createDataFrame([(s,) for s in lines], "j string")
    return rdd_free.select(F.from_json("j", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*")


def chart_rows(spark, records, capture_id=1, day="20250303", at=AT):
    df = _records(spark, records, CHART_RECORD)
    pos = F.monotonically_increasing_id()
    ordered = df.withColumn("pos", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(pos)) - 1)
    return ordered.select(*CHART_RECORD.fieldNames(), F.col("pos").cast("long"),
                          F.lit(capture_id).cast("long").alias("capture_id"), F.lit(day).alias("dt"),
                          F.lit(at).cast("timestamp").alias("fetched_at"))


def catalog_rows(spark, records, capture_id=2, day="20250303", at=AT):
    df = _records(spark, records, CATALOG_RECORD)
    return df.select(*CATALOG_RECORD.fieldNames(), F.lit(capture_id).cast("long").alias("capture_id"),
                     F.lit(day).alias("dt"), F.lit(at).cast("timestamp").alias("fetched_at"))


def pages(spark, rows: list[tuple]):
    """Response pages from (capture_id, page_offset, page_limit, fetched_at, dt, body) tuples."""
    return spark.createDataFrame(rows, RESPONSES)


def write_lake(tmp_path, chart=None, catalog=None, chart_pages=None, catalog_pages=None) -> str:
    root = tmp_path / f"lake-{uuid.uuid4().hex[:8]}"
    spark = next(x for x in (chart, catalog, chart_pages, catalog_pages) if x is not None).sparkSession
    empty = {
        "chart_tracks": chart, "catalog_tracks": catalog,
        "chart_responses": chart_pages, "catalog_responses": catalog_pages,
    }
    from tracklake.schemas import CATALOG_TRACKS, CHART_TRACKS

    schemas = {"chart_tracks": CHART_TRACKS, "catalog_tracks": CATALOG_TRACKS,
               "chart_responses": RESPONSES, "catalog_responses": RESPONSES}
    for name, df in empty.items():
        if df is None:
            df = spark.createDataFrame([], schemas[name])
        df.coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)
