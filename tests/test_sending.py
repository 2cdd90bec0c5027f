"""Documents sent through a transport that answers for each of them.

Records and the stand-in for a search index are made up for the tests.
"""

from __future__ import annotations

import pytest

from lakes import catalog_rows, chart_rows, write_lake
from tracklake.operators.export import send_documents
from tracklake.plans import export


def patchy_index(broken=None):
    """Every other document of a batch is busy; those without an artist name are refused."""
    def transport():
        def send(batch):
            if broken and f'"_index":"{broken}"' in batch[0]:
                raise ConnectionError("index is gone")
            return ["busy" if i % 2 else "refused" if '"artist_name":null' in line else "ok" for i, line in enumerate(batch)]

        return send

    return transport


@pytest.fixture
def source(spark, tmp_path):
    chart = chart_rows(spark, [{"name": "Song", "artist": {"name": "Ana"}, "playcount": "10"}] * 2)
    catalog = catalog_rows(spark, [{"id": f"t{i}", "name": "Song", "popularity": i, "artists": [{"id": str(i), "name": n}]}
                                   for i, n in enumerate(["Ana", "Ana", None, "Bo", None])])
    return write_lake(tmp_path, chart, catalog)


def test_each_document_is_indexed_or_refused_once(spark, source, tmp_path):
    root = str(tmp_path / "out")
    sent = export.send_search_documents(spark, source, patchy_index(), root, batch_size=3, pause=0.0).collect()
    documents = export.export_search_documents(spark, source).collect()
    assert sorted((r.index_name, r.dt, r.document) for r in sent) == sorted(map(tuple, documents))
    assert all((r.status == "refused") == ('"artist_name":null' in r.document) for r in sent)
    assert {r.attempts for r in sent} == {1, 2}
    assert spark.read.parquet(f"{root}/index/refused").count() == 2
    status = {(r.table_name, r.status): r.docs for r in spark.read.parquet(f"{root}/index/status").collect()}
    assert status == {("hot_tracks", "indexed"): 4, ("artist_track_count_metrics", "indexed"): 3,
                      ("artist_track_count_metrics", "refused"): 2}


def test_a_failing_index_leaves_the_other_table_sent(spark, source, tmp_path):
    root = str(tmp_path / "out")
    with pytest.raises(export.ExportError, match="hot_tracks on 20250303"):
        export.send_search_documents(spark, source, patchy_index("hot_tracks"), root, pause=0.0)
    assert {r.index_name for r in spark.read.parquet(f"{root}/index/outcomes").collect()} == {"artist_track_count_metrics"}


def test_endlessly_busy_documents_fail(spark):
    docs = spark.createDataFrame([("i", "20250303", "{}")], "index_name string, dt string, document string")
    with pytest.raises(Exception, match="still answered busy after 3 attempts"):
        send_documents(docs, lambda: lambda batch: ["busy"] * len(batch), pause=0.0, most=3).collect()
