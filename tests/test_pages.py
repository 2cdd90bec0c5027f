"""Captured response pages: classification, unnesting, page windows, landing.

Bodies below are made up for the test, including deliberately broken
ones (cut off, error objects, empty envelopes).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakes import pages, write_lake
from tracklake.plans import landing
from tracklake.sources import responses

T0 = dt.datetime(2025, 3, 3, 4, 0, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def chart_body(records):
    return json.dumps({"tracks": {"track": records, "@attr": {"page": "1"}}})


def catalog_body(items, total):
    return json.dumps({"tracks": {"href": "h", "limit": 50, "offset": 0, "total": total, "items": items}})


CHART_PAGES = [
    (10, 0, 500, at(0), "20250303", chart_body([{"name": "A", "playcount": 12, "listeners": " 7 ",
                                                  "artist": {"name": "X"}}, None, {"name": "B"}])),
    (10, 0, 500, at(0), "20250303", chart_body([{"name": "A", "playcount": 12, "listeners": " 7 ",
                                                  "artist": {"name": "X"}}, None, {"name": "B"}])),
    (10, 498, 500, at(1), "20250303", chart_body([{"name": "C"}, {"name": "D"}, {"name": "E"}])),
    (11, 0, 500, at(2), "20250303", "{}"),
    (11, 0, 500, at(3), "20250303", '{"tracks": {}}'),
    (11, 0, 500, at(4), "20250303", '{"error": 29, "message": "rate limited"}'),
    (11, 0, 500, at(5), "20250303", '{"tracks": {"track": [{"name": "cut'),
]


def test_classify_pages(spark):
    out = responses.classify_pages(pages(spark, CHART_PAGES), responses.CHART).collect()
    got = sorted((r["capture_id"], r["page_offset"], r["status"], r["record_count"], r["null_elements"]) for r in out)
    assert got == sorted([(10, 0, "ok", 2, 1), (10, 0, "ok", 2, 1), (10, 498, "ok", 3, 0),
                          (11, 0, "empty", 0, 0), (11, 0, "empty", 0, 0), (11, 0, "error", 0, 0),
                          (11, 0, "malformed", 0, 0)])


def test_chart_records_keep_copies_and_limit(spark):
    out = responses.chart_response_records(pages(spark, CHART_PAGES)).collect()
    got = sorted((r["pos"], r["name"], r["playcount"], r["listeners"], r["artist_name"]) for r in out)
    # Both copies of page 0 count; the null element keeps its index; pos 500 is cut.
    assert got == [(0, "A", "12", " 7 ", "X"), (0, "A", "12", " 7 ", "X"), (2, "B", None, None, None),
                   (2, "B", None, None, None), (498, "C", None, None, None), (499, "D", None, None, None)]


def test_quarantine_reasons(spark, tmp_path):
    lake = write_lake(tmp_path, chart_pages=pages(spark, CHART_PAGES))
    out = landing.response_quarantine(spark, lake, out_root=str(tmp_path / "out")).collect()
    assert sorted(r["reason"] for r in out) == ["error", "malformed", "no_records", "no_records"]
    assert all(r["body"] for r in out)


@pytest.mark.parametrize("total,kept", [(0, []), (1, []), (2, [0]), (100, [0]), (101, [0]),
                                        (102, [0, 50]), (250, [0, 50, 100])])
def test_page_window(spark, total, kept):
    rows = [(7, 0, 1, at(0), "20250303", catalog_body([], total))]
    rows += [(7, off, 50, at(1 + i), "20250303", catalog_body([], total)) for i, off in enumerate(range(0, 300, 50))]
    out = responses.page_window(pages(spark, rows)).collect()
    assert sorted(r["page_offset"] for r in out) == kept


def test_page_window_total_rules(spark):
    rows = [
        (1, 0, 1, at(0), "d", catalog_body([], 400)), (1, 0, 1, at(5), "d", '{"tracks": {"total": 9'),
        (2, 0, 1, at(0), "d", catalog_body([], 120.0)),
        (3, 0, 1, at(0), "d", catalog_body([], "300")),
    ]
    rows += [(c, off, 50, at(9), "d", "x") for c in (1, 2, 3, 4) for off in (0, 50, 100, 150)]
    got = sorted((r["capture_id"], r["total"], r["page_offset"])
                 for r in responses.page_window(pages(spark, rows)).collect())
    # The latest copy that parses wins; non-integer or missing totals count as 0.
    assert got == [(1, 400, 0), (1, 400, 50), (1, 400, 100), (1, 400, 150)]


def test_land_chart_capture_picks_capture_and_copy(spark, tmp_path):
    rows = [
        (20, 0, 500, at(0), "20250303", chart_body([{"name": "old"}])),
        (21, 0, 500, at(10), "20250303", chart_body([{"name": "first"}, {"name": "first2"}])),
        (21, 0, 500, at(30), "20250303", chart_body([{"name": "retried", "playcount": 5}])),
        (21, 0, 500, at(40), "20250303", '{"tracks": {"track": [{"na'),
        (20, 1, 500, at(50), "20250303", chart_body([{"name": "late page of old run"}])),
        (30, 0, 500, at(60), "20250304", chart_body([{"name": "Ünïcode  spaced ", "duration": "0"}])),
    ]
    lake = write_lake(tmp_path, chart_pages=pages(spark, rows))
    out = landing.land_chart_capture(spark, lake, out_root=str(tmp_path / "out")).collect()
    got = sorted((r["dt"], r["capture_id"], r["pos"], r["name"], r["playcount"]) for r in out)
    assert got == [("20250303", 21, 0, "retried", "5"), ("20250304", 30, 0, "Ünïcode  spaced ", None)]
