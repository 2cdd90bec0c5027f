"""Lake storage: raw JSON round trips, per-date rewrites, keyed merges, export.

Records are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakes import catalog_rows, chart_rows, write_lake
from test_metrics import CATALOG, CHART
from tracklake.operators import export as export_ops
from tracklake.plans import export, maintenance
from tracklake.sources import keyed, lake

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("lake")
    chart = chart_rows(spark, CHART).unionByName(chart_rows(spark, CHART[:3], capture_id=5, day="20250304"))
    catalog = catalog_rows(spark, CATALOG).unionByName(
        catalog_rows(spark, CATALOG[:2], capture_id=6, day="20250305"))
    return write_lake(base, chart, catalog)


def test_raw_round_trip_is_exact(spark, small_lake, tmp_path):
    back = maintenance.raw_json_round_trip(spark, small_lake, out_root=str(tmp_path))
    src = spark.read.parquet(f"{small_lake}/catalog_tracks.parquet").select(
        "dt", "id", "name", "popularity", "available_markets", "artists")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))


def test_raw_reader_rejects_malformed_text(spark, tmp_path):
    path = tmp_path / "raw" / "dt=20250101"
    path.mkdir(parents=True)
    (path / "part-0.json").write_text('{"id": "x", "name": "ok"}\n{"id": "y", "name": \n')
    from tracklake.schemas import CATALOG_RECORD

    with pytest.raises(Exception):
        lake.read_raw(spark, str(tmp_path / "raw"), CATALOG_RECORD, multiline=False).collect()


def test_rewrite_replaces_one_date_only(spark, small_lake, tmp_path):
    out = {r["dt"]: r["row_count"] for r in
           maintenance.dated_snapshot_rewrite(spark, small_lake, out_root=str(tmp_path)).collect()}
    assert out == {"20250303": 0, "20250304": 3}
    path = lake.table_dir(str(tmp_path), lake.FORMATTED, "top_tracks")
    assert lake.read_date(spark, path, "20250304").count() == 3
    assert lake.read_date(spark, path, "20250303").count() == 0
    with pytest.raises(AnalysisException):
        lake.read_date(spark, path, "20250399").collect()


def test_upsert_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "docs")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "doc_id string, v int")
    keyed.upsert(spark, path, first, ["doc_id"])
    update = spark.createDataFrame([("b", 3), ("c", 4)], "doc_id string, v int")
    once = sorted(map(tuple, keyed.upsert(spark, path, update, ["doc_id"]).collect()))
    twice = sorted(map(tuple, keyed.upsert(spark, path, update, ["doc_id"]).collect()))
    assert once == twice == [("a", 1), ("b", 3), ("c", 4)]


def test_documents_keep_nulls_integers_and_times(spark):
    df = spark.createDataFrame(
        [("a1", None, 3, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "20250303")],
        "artist_id string, artist_name string, track_count bigint, processed_at_utc timestamp, dt string")
    doc = export_ops.index_documents(df, "artist_track_count_metrics", AS_OF).first()
    assert doc["document"] == ('{"artist_id":"a1","artist_name":null,"track_count":3,'
                               '"processed_at_utc":"2025-01-01T00:00:00.000000",'
                               '"import_timestamp":"2025-01-01T00:00:00.000000"}')
    line = export_ops.bulk_lines(export_ops.index_documents(df, "x", AS_OF)).first()["line"]
    action, source = line.split("\n")
    assert action == '{"index":{"_index":"x"}}' and source.startswith('{"artist_id"')


def test_export_status_and_failure_isolation(spark, small_lake, tmp_path):
    usage = export.build_usage(spark, small_lake, str(tmp_path), AS_OF)
    days = ["20250303", "20250304", "20250305"]
    broken = dict(usage, hot_tracks=str(tmp_path / "not-a-table-file.txt"))
    (tmp_path / "not-a-table-file.txt").write_text("x")
    status = {(r["dt"], r["table_name"]): (r["status"], r["docs"])
              for r in export.export_tables(spark, broken, days, str(tmp_path / "bulk"), AS_OF).collect()}
    assert status[("20250303", "artist_track_count_metrics")] == ("ok", 6)
    assert status[("20250305", "artist_track_count_metrics")] == ("ok", 1)
    assert status[("20250304", "artist_track_count_metrics")][0] == "missing"
    good = {(r["dt"], r["table_name"]): (r["status"], r["docs"])
            for r in export.export_tables(spark, usage, days, str(tmp_path / "bulk2"), AS_OF).collect()}
    assert good[("20250303", "hot_tracks")] == ("ok", 6)
    assert good[("20250304", "hot_tracks")][0] == "missing"
    lines = spark.read.text(str(tmp_path / "bulk2")).where(F.col("index_name") == "hot_tracks")
    assert lines.count() == 12


def test_track_dimension_merges_in_any_order(spark, tmp_path):
    rows = catalog_rows(spark, CATALOG, capture_id=1, day="20250303").unionByName(
        catalog_rows(spark, [dict(CATALOG[0], popularity=99)], capture_id=2, day="20250310"))
    all_at_once = sorted(map(tuple, maintenance.merge_track_dimension(spark, rows, str(tmp_path / "a")).collect()),
                         key=repr)
    path = str(tmp_path / "b")
    for day in ["20250310", "20250303", "20250310"]:
        out = maintenance.merge_track_dimension(spark, rows.where(F.col("dt") == day), path)
    assert sorted(map(tuple, out.collect()), key=repr) == all_at_once
    t1 = [r for r in all_at_once if r[0] == "t1"][0]
    assert t1[2] == 99 and t1[4:] == ("20250303", "20250310", 2)


def test_send_bulk_batches_whole_pairs(spark, tmp_path):
    df = spark.createDataFrame([(f"a{i}", i, "20250303") for i in range(23)],
                               "artist_id string, track_count bigint, dt string").repartition(3)
    lines = export_ops.bulk_lines(export_ops.index_documents(df, "artist_track_count_metrics", AS_OF))
    folder = tmp_path / "sent"
    folder.mkdir()
    target = str(folder)

    def transport():
        # A stand-in for a search server: each batch becomes one file (made up for the test).
        import os
        import uuid

        def send(batch):
            with open(os.path.join(target, f"{uuid.uuid4().hex}.ndjson"), "w") as fh:
                fh.write("\n".join(batch) + "\n")

        return send

    assert export_ops.send_bulk(lines, transport, batch_size=5) == 23
    files = list(folder.glob("*.ndjson"))
    assert all(len(f.read_text().splitlines()) <= 10 for f in files)
    sent = [ln for f in files for ln in f.read_text().splitlines()]
    assert len(sent) == 46
    assert all(ln == '{"index":{"_index":"artist_track_count_metrics"}}'
               for f in files for ln in f.read_text().splitlines()[0::2])


def test_snapshot_key(spark):
    from tracklake.functions.columns import run_day, snapshot_key

    row = spark.createDataFrame([("20250303",)], "dt string").select(snapshot_key(run_day("dt")).alias("k")).first()
    assert row["k"] == "20250303"


def test_raw_reader_array_files(spark, tmp_path):
    from tracklake.schemas import CHART_RECORD

    day = tmp_path / "arrays" / "dt=20250101"
    day.mkdir(parents=True)
    # Made-up chart records in one indented JSON array, as older landings wrote them.
    (day / "a.json").write_text('[\n  {"name": "A", "playcount": 5},\n  {"name": "B", "artist": {"name": "X"}}\n]\n')
    (day / "b.json").write_text("[]\n")
    out = lake.read_raw(spark, str(tmp_path / "arrays"), CHART_RECORD, multiline=True).collect()
    assert sorted((r["name"], r["playcount"], r["dt"]) for r in out) == [("A", "5", "20250101"),
                                                                           ("B", None, "20250101")]
    (day / "c.json").write_text('[\n  {"name": "C", "playc')
    with pytest.raises(Exception):
        lake.read_raw(spark, str(tmp_path / "arrays"), CHART_RECORD, multiline=True).collect()


def test_failing_transport_fails_only_its_table(spark, small_lake, tmp_path):
    usage = export.build_usage(spark, small_lake, str(tmp_path), AS_OF)
    sent_dir = str(tmp_path / "sent")
    (tmp_path / "sent").mkdir()

    def transport():
        # A stand-in search server, made up for the test, that rejects hot-track documents.
        import os
        import uuid

        def send(batch):
            if any('"_index":"hot_tracks"' in line for line in batch):
                raise ConnectionError("index rejected the batch")
            with open(os.path.join(sent_dir, f"{uuid.uuid4().hex}.ndjson"), "w") as fh:
                fh.write("\n".join(batch) + "\n")

        return send

    status = {(r["dt"], r["table_name"]): r["status"] for r in export.export_tables(
        spark, usage, ["20250303"], str(tmp_path / "bulk"), AS_OF, transport_factory=transport).collect()}
    assert status == {("20250303", "artist_track_count_metrics"): "ok", ("20250303", "hot_tracks"): "failed"}
    with pytest.raises(export.ExportError):
        export.raise_on_failure(export.export_tables(
            spark, usage, ["20250303"], str(tmp_path / "bulk"), AS_OF, transport_factory=transport))
