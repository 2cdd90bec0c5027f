"""Benchmark windows in documents against a comparison of every place."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tracklake.llm import decontamination
from tracklake.llm.decontamination import benchmark_overlap

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def brute_force(text, items):
    found, hit, listed = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(found) - n + 1):
                if found[j:j + n] == own[i:i + n]:
                    hit.update(range(j, j + n))
                    listed |= {str(item)} - {"None"}
    return len(found), len(hit), sorted(listed)


def test_overlap_equals_brute_force(spark, documents):
    rng = random.Random(5)
    def text(n):
        return " ".join(rng.choice(["the", "of", "Ä1", "x", "Run", "éa", "b2"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 14, 30]))) for i in range(12)] + [(90, None), (91, "..."), (None, text(12))]
    items += [items[3], (10, items[3][1])]
    rows = [(i, text(40) + ". " + (rng.choice(items)[1] or "") + "! " + text(5)) for i in range(30)]
    rows += [(100, None), (101, ""), (101, items[4][1]), (None, items[5][1]), rows[0], (7, text(3000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(documents(rows), benchmark).collect()
    expected = [(i, *brute_force(t, items)) for i, t in rows]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_hit, r["items"]) for r in benchmark_overlap(documents([(1, "a b")]), none).collect()] == [(0, [])]
    assert benchmark_overlap(documents([]), none).count() == 0


def test_common_short_items_need_no_words_around_their_places(spark, documents):
    """A worker's memory follows the text, not its places times the size of a window."""
    def carried(item):
        benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
        cut = benchmark.select(F.inline(decontamination.item_windows(F.col("text"))))
        size = F.size("words")
        shingles = cut.select("words", F.inline("shingles")).select("hash", size.alias("length"), size.alias("size"))
        found = docs.select(decontamination._places("text", decontamination._sought(shingles, 10)).alias("p"))
        return found.select(F.size("p.places"), F.expr("aggregate(p.places, 0, (n, x) -> n + size(x.around))")).first()

    docs = documents([(1, "the cat and " * 20_000)])
    assert tuple(carried("the")) == (20_000, 20_000) and tuple(carried("cat and")) == (20_000, 40_000)
    (row,) = benchmark_overlap(docs, spark.createDataFrame([(1, "the"), (2, "cat and the")], "item_id long, text string")).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (60_000, 59_998, ["1", "2"])
