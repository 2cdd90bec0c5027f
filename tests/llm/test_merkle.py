"""Manifest proofs against a tree built row by row; all rows are made up for the test."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tracklake.llm import merkle

FIELDS = ["doc_id", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over *digests* and the digests beside each leaf's path."""
    proofs, leaves = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 8)
        for at in runs:
            run = digests[at:at + 8]
            for j in range(len(run)):
                for leaf in leaves[at + j]:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
        leaves = [sum(leaves[at:at + 8], []) for at in runs]
        digests = [sha("".join(digests[at:at + 8])) for at in runs]
    return digests[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    def place(row):
        return (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, digest(row[0], row[2]))

    groups = [list(g) for _, g in groupby(sorted(rows, key=place), key=lambda r: r[1])]
    trees = [tree([digest(r[0], r[2]) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return [(r[0], digest(r[0], r[2]), subroot, root, own + up)
            for g, (subroot, proofs), up in zip(groups, trees, above) for r, own in zip(g, proofs)]


ODD = [(None, "en", "no id"), (7, "en", None), (7, "en", ""), (7, "en", ""), (1, None, "no language"), (1, "é", "lone")]


@pytest.mark.parametrize("rows", [
    ODD, [(5, "en", "only row")], [(i, "en", f"row {i}") for i in range(8)], [(i, "en", f"row {i}") for i in range(9)],
    ODD + [(i, "en" if i % 7 else f"l{i}", f"Row {i} " * (i % 5)) for i in range(700)]])
def test_manifest_equals_a_tree_built_row_by_row(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("x"))
    got = merkle.manifest(docs, FIELDS).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=repr) == sorted(
        expected(rows), key=repr)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", f"Row {i}") for i in range(20)], "doc_id long, lang string, text string")
    received = docs.withColumn("received", merkle.row_digest(
        F.col("doc_id"), F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text"))))
    made = merkle.manifest(received, FIELDS, keep=("doc_id", "received"))
    wrong = made.where(merkle.folded(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]


def test_an_empty_table_gives_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, lang string, text string"), FIELDS).collect() == []
