"""SimHash groups against all pairs, and which rows stay."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracklake.llm import simhash


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c é", "c é a")]
    expected = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 3)
    got = simhash.text_fingerprints(["A  b\tc é a", None, " \n", "a b", "one"], 3)
    assert got.tolist() == [expected, 0, 0, xxh64_intdigest(b"a b", 42), xxh64_intdigest(b"one", 42)]


def test_links_are_all_pairs_within_three_bits(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        start = rng.getrandbits(64)
        values |= {start} | {start ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for _ in range(6)}
    fps = np.array(sorted(values), dtype=np.uint64)
    expected = {(int(a), int(b)) for i, a in enumerate(fps) for b in fps[i + 1:] if int(a ^ b).bit_count() <= 3}
    df = spark.createDataFrame([(int(v),) for v in fps.view(np.int64)], "fp long")
    found = {tuple(sorted((r.src % (1 << 64), r.dst % (1 << 64)))) for r in simhash.fingerprint_links(df).collect()}
    assert found == expected


def test_one_row_of_each_group_stays(spark, documents):
    long = " ".join(f"w{i}" for i in range(60))
    docs = documents([(5, long), (3, long), (3, long), (9, "something else here"), (None, None), (None, ""), (7, None)])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, long), (7, None), (9, "something else here")]
    assert simhash.keep_one_per_group(documents([])).count() == 0


def test_few_fingerprints_meet_by_chance(spark):
    """Candidates per fingerprint stay far below one for tables of any size that a test can hold."""
    fps = spark.range(300_000).select(F.xxhash64("id").alias("fp"))
    assert simhash.fingerprint_links(fps, 3).count() == 0
    for first, width in simhash._grids(3):
        bits = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
        cells = fps.groupBy(simhash._cell(bits, width)).count().where("count > 1").count()
        assert cells < 40


def test_components_against_all_pairs(spark, documents):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " "]
    for _ in range(12):
        text = rng.choices(words, k=300)
        for _ in range(6):
            texts.append(" ".join(text))
            text = text[:]
            text[rng.randrange(300)] = rng.choice(words)
    fps = simhash.text_fingerprints(texts, 3)
    lowest = np.arange(len(texts))
    near = np.array([[int(a ^ b).bit_count() <= 3 for b in fps] for a in fps])
    for _ in texts:
        lowest = np.where(near, lowest, len(texts)).min(axis=1)
    got = {r.doc_id: r.component for r in simhash.near_duplicate_groups(documents(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(lowest.tolist())) and len(set(lowest.tolist())) < len(texts) - 10
