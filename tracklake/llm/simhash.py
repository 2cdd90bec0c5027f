"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles, and texts whose
fingerprints differ in a few bits are linked.  The links come from a range
join instead of a comparison of all pairs:

* A fingerprint is embedded as the bit counts of its two-bit segments.  The
  segments overlap by one bit, which tells many more fingerprints apart than
  segments side by side.  One differing bit moves the two counts that hold it by one
  each, so half the Manhattan distance of two embeddings never exceeds the
  number of differing bits.
* The bits are dealt into ``max_bits // 2 + 1`` grids.  Fingerprints that
  differ in at most ``max_bits`` bits are at most one such step apart in at
  least one grid, so each looks into its own cell and the cells one step up
  (the partner one step down finds the pair from its side).
* The pairs found are verified on the fingerprints themselves.

A grid of 32 bits has so many cells that a fingerprint meets about 15 others by chance among
a billion, and fewer than one among fifty million.

Equal fingerprints are one node from the start, so exact copies add no
pairs, and groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tracklake.llm.rows import one_of_repeats, row_key, without_rows
from tracklake.llm.text import NOT_SPACE, Texts, slices
from tracklake.operators.graph import connected_components
from tracklake.sources import lake

HASH_SEED = 42
#: Shingles hashed at a time, so that memory doesn't follow a text's length.
BLOCK = 50_000
BITS = 64


def text_fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    """SimHash of each text as uint64; a text without words has fingerprint zero.

    Words are separated by white space with ASCII capitals lowered; a text of
    fewer words than *shingle* is one shingle.  A bit is set if over half of
    the shingles' hashes have it set.
    """
    t = Texts(texts)
    inside = NOT_SPACE[t.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    spaced = np.where(inside, t.data, np.uint8(0x20))[keep].tobytes()  # one space after each word
    length = t.end - t.start
    stop = np.cumsum(length + 1) - 1
    begin = stop - length
    out = np.zeros(len(t), dtype=np.uint64)
    for r, (first, last) in enumerate(zip(t.first.tolist(), t.last.tolist())):
        if first == last:
            continue
        k = min(shingle, last - first)
        count = last - first - k + 1
        ones = np.zeros(64, dtype=np.int64)
        for lo in range(first, first + count, BLOCK):
            hi = min(lo + BLOCK, first + count)
            hashes = np.array([xxh64_intdigest(spaced[a:b], HASH_SEED) for a, b in
                               zip(begin[lo:hi].tolist(), stop[lo + k - 1:hi + k - 1].tolist())], dtype="<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
                axis=0, dtype=np.int64)
        out[r] = np.packbits(2 * ones > count, bitorder="little").view("<u8")[0]
    return out


def fingerprint(text, shingle: int = 3):
    """Column expression: the SimHash of a text column as BIGINT (its 64 bits)."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            parts = [text_fingerprints(texts[a:b], shingle).view(np.int64) for a, b in slices(texts)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0, np.int64))

    return simhash(text)


def _grids(max_bits: int) -> list[tuple[int, int]]:
    """The first bit of each grid and the number of its bits."""
    n = max_bits // 2 + 1
    edges = [g * BITS // n for g in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _cell(bits, width: int):
    """The counts (0 to 2) of the overlapping two-bit segments of *width* bits: which are odd, and which are two."""
    moved = F.shiftrightunsigned(bits, 1)
    return bits.bitwiseXOR(moved).bitwiseOR(F.shiftleft(bits.bitwiseAND(moved), width))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(src, dst): every pair of distinct fingerprints that differ in at most *max_bits* bits.

    *fingerprints* has one BIGINT column ``fp`` without repeats, *max_bits* is
    at least 2.  A pair may be returned once for each grid.
    """
    own, up = [], []
    for g, (first, width) in enumerate(_grids(max_bits)):
        bits = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))

        def place(bits, above: bool):
            return F.struct(F.lit(g).alias("grid"), _cell(bits, width).alias("cell"), F.lit(above).alias("up"))

        own.append(place(bits, False))
        for i in range(width):
            bit = F.lit(1 << i)
            up.append(F.when(bits.bitwiseAND(bit) == 0, place(bits.bitwiseOR(bit), True)))
    cells = fingerprints.select("fp", F.inline(F.array(*own))).select("grid", "cell", F.col("fp").alias("dst"))
    probes = fingerprints.select("fp", F.inline(F.array_compact(F.array(*own, *up)))).select(
        "grid", "cell", "up", F.col("fp").alias("src"))
    return (probes.join(cells, ["grid", "cell"])
            .where((F.col("up") | (F.col("src") < F.col("dst")))
                   & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
            .select("src", "dst"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, row_key, fp, root, component): one row for each row of *docs*.

    ``fp`` is the fingerprint, ``root`` the group's smallest fingerprint and
    ``component`` the smallest id among the rows reachable over links.
    ``row_key`` finds the row again in *docs* (:mod:`tracklake.llm.rows`).
    NULL and blank texts have fingerprint zero and are linked like any other;
    rows without an id belong to groups but name none (a group of only such
    rows has a NULL component).  Repeated rows stay.
    """
    lake.shared_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"),
                       fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    groups = rows.groupBy("fp").agg(F.min("doc_id").alias("lowest"))
    links = fingerprint_links(groups.select("fp"), max_bits).distinct().checkpoint()
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    linked = connected_components(ends, links).select(F.col("node").alias("fp"), F.col("component").alias("root"))
    groups = groups.join(linked, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = groups.groupBy("root").agg(F.min("lowest").alias("component"))
    named = groups.join(lowest, "root").select("fp", "root", "component")
    return rows.join(named, "fp").select("doc_id", "row_key", "fp", "root", "component")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of *docs* without near-duplicates: the row with the smallest id of each group.

    All columns are kept.  Of a group whose rows all lack an id, one row
    stays; of repeated rows, one row stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, max_bits).checkpoint()
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row_key"))
    kept = groups.groupBy("root").agg(F.coalesce(F.min(named)["row_key"], F.min("row_key")).alias("row_key"))
    keys = groups.groupBy("row_key").count().join(kept.select("row_key", F.lit(True).alias("kept")), "row_key", "left")
    out = without_rows(docs, keys.where(F.col("kept").isNull()).select("row_key"), doc_id, text)
    return one_of_repeats(out, keys.where(F.col("kept") & (F.col("count") > 1)).select("row_key"), doc_id, text)
