"""Fields of captured records against the declared schemas, on pages made up for the test."""

from __future__ import annotations

import json

from lakes import AT, pages, write_lake
from tracklake.plans import reports


def test_fields_and_types_of_records(spark, tmp_path):
    def page(day, records):
        return (1, 0, 500, AT, day, json.dumps({"tracks": {"track": records}}))

    first = page("20250303", [{"name": "A", "playcount": 5, "artist": {"name": None, "rank": 1.5}}, None, "text",
                              {"name": "B", "image": [{"size": "s"}, {"size": 3}, [True]], "Name": {}}])
    rows = [first, first, page("20250304", [{"name": None, "new": None}]),
            (1, 0, 500, AT, "20250305", '{"tracks": {"track": [{"na'), (1, 0, 500, AT, "20250305", '{"tracks": {"track": {}}}')]
    catalog = [(2, 0, 50, AT, "20250303", json.dumps({"tracks": {"items": [{"popularity": 3}, {"popularity": "3"}]}}))]
    lake = write_lake(tmp_path, chart_pages=pages(spark, rows), catalog_pages=pages(spark, catalog))
    one, two = "20250303", "20250304"
    expected = {
        ("chart", "name", "string", 4, one, one, False), ("chart", "name", "null", 1, two, two, False),
        ("chart", "playcount", "number", 2, one, one, True), ("chart", "artist", "object", 2, one, one, False),
        ("chart", "artist.name", "null", 2, one, one, False), ("chart", "artist.rank", "number", 2, one, one, True),
        ("chart", "image", "array", 2, one, one, False), ("chart", "image[]", "object", 2, one, one, False),
        ("chart", "image[]", "array", 2, one, one, True), ("chart", "image[][]", "boolean", 2, one, one, True),
        ("chart", "image[].size", "string", 2, one, one, False), ("chart", "image[].size", "number", 2, one, one, True),
        ("chart", "Name", "object", 2, one, one, True), ("chart", "new", "null", 1, two, two, True),
        ("catalog", "popularity", "number", 1, one, one, False), ("catalog", "popularity", "string", 1, one, one, True)}
    got = [tuple(r) for r in reports.response_schema_drift(spark, lake).collect()]
    assert len(got) == len(expected) and set(got) == expected
