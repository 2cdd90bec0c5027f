"""Small tables of documents for the text operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words long, items string, ids string"


@pytest.fixture
def documents(spark):
    """Builds documents from (id, text) pairs, with extra columns named like results of the operators."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, 1, "x", "y") for i, t in rows], SCHEMA)

    return build
