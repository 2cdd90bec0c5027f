"""Benchmark decontamination: passages of benchmark items inside documents.

An item is a set of windows, each a run of consecutive words, and a window
is contained in a document if all its words stand there in order.  The join
is prefix-filtered: a contained window has all its shingles in the document,
so it is enough to look up one of them, and the rarest is the cheapest.

1. Windows are cut into shingles, and one pass over the documents counts
   these.  A window with a shingle that no document holds is out.
2. The rarest shingle of each remaining window is its prefix.  A second pass
   returns the places of prefix shingles with the words around them.  An item
   shorter than a window is a shingle itself and needs no words around it,
   however common it is.
3. The places meet the windows in an ordinary join.  The window must fit
   into the document around the shingle (positional and length bound), and
   its words must equal those of the document.

The passes know the sought shingles from a bitmap that grows with their number,
up to a bound; a false hit in it only costs a lookup in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.rows import row_key
from tracklake.llm.text import ALPHANUMERIC, Texts, slices
from tracklake.sources import lake

WINDOW, SHINGLE = 10, 3
#: Logarithm of the bitmap's bits: 32 for each sought shingle, from 1 MB to 32 MB.
LEAST_BITS, MOST_BITS = 23, 28

WINDOWS = "array<struct<words:array<string>,shingles:array<struct<hash:long,at:int>>>>"
PLACES = "struct<n_words:long,places:array<struct<hash:long,at:long,around:array<string>,inside:int>>>"


def item_windows(text: Column, window: int = WINDOW, shingle: int = SHINGLE) -> Column:
    """The windows of each item with their shingles; an item of fewer words is one window and one shingle."""
    @F.pandas_udf(WINDOWS)
    def cut(batch: pd.Series) -> pd.Series:
        out = []
        for text in batch:
            t = Texts([text], ALPHANUMERIC)
            words, n = [t.word(i) for i in range(len(t.start))], len(t.start)
            size = min(window, n)
            k = min(shingle, size) if size == window else size
            hashes = t.run_hashes(t.runs(k), k).view(np.int64).tolist() if n else []
            out.append([{"words": words[i:i + size],
                         "shingles": [{"hash": hashes[i + j], "at": j} for j in range(size - k + 1)]}
                        for i in range(n - size + 1)] if n else [])
        return pd.Series(out, dtype=object)

    return cut(text)


@dataclass
class Sought:
    """Sought shingles of one length: a bitmap of their hashes, and how many words around a place are needed."""

    length: int
    around: int
    bits: int
    words: Broadcast

    def places(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The first words and hashes of the text's shingles that the bitmap knows."""
        at = t.runs(self.length)
        if not len(at):
            return at, np.empty(0, dtype=np.uint64)
        hashes = t.run_hashes(at, self.length)
        bucket = hashes >> np.uint64(64 - self.bits)
        known = (self.words.value[bucket >> np.uint64(6)] >> (bucket & np.uint64(63)) & np.uint64(1)).astype(bool)
        return at[known], hashes[known]


def _sought(shingles: DataFrame, window: int) -> list[Sought]:
    """What to look for, by the length of shingles, from (hash, length, size of the window).

    The executors fold the hashes into the 64-bit words of a bitmap.
    """
    out = []
    kinds = shingles.groupBy("length", (F.col("size") > F.col("length")).alias("inner")).agg(F.count_distinct("hash").alias("n"))
    for length, inner, n in sorted(kinds.collect()):
        bits = min(max(LEAST_BITS, (32 * n).bit_length()), MOST_BITS)
        bucket = F.shiftrightunsigned("hash", 64 - bits)
        own = shingles.where((F.col("length") == length) & ((F.col("size") > F.col("length")) == inner))
        words = (own.select(F.shiftright(bucket, 6).alias("word"),
                            F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))").alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        bitmap = np.zeros(1 << (bits - 6), dtype=np.int64)
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        out.append(Sought(length, window - length if inner else 0, bits,
                          shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))))
    return out


def _shingle_counts(docs: DataFrame, text: str, sought: list[Sought]) -> DataFrame:
    """(hash, count) of the sought shingles over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            found = [kind.places(t)[1] for a, b in slices(texts) for t in [Texts(texts[a:b], ALPHANUMERIC)] for kind in sought]
            hashes, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"hash": hashes.view(np.int64), "count": counts.astype(np.int64)})

    partial = docs.select(F.col(text).alias("text")).mapInPandas(count, "hash long, count long")
    return partial.groupBy("hash").agg(F.sum("count").alias("count"))


def _places(text: str, sought: list[Sought]) -> Column:
    """Word count of each text and the places of the sought shingles, with the words around them."""
    @F.pandas_udf(PLACES)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, n_words, places = batch.tolist(), [], []
            for a, b in slices(texts):
                t = Texts(texts[a:b], ALPHANUMERIC)
                n_words += t.n_words.tolist()
                own: list[list[dict]] = [[] for _ in range(len(t))]
                for kind in sought:
                    at, hashes = kind.places(t)
                    for i, h in zip(at.tolist(), hashes.view(np.int64).tolist()):
                        r = int(t.row[i])
                        lo, hi = max(int(t.first[r]), i - kind.around), min(int(t.last[r]), i + kind.length + kind.around)
                        own[r].append({"hash": h, "at": i - int(t.first[r]), "inside": i - lo,
                                       "around": [t.word(j) for j in range(lo, hi)]})
                places += own
            yield pd.DataFrame({"n_words": n_words, "places": pd.Series(places, dtype=object)})

    return find(F.col(text))


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, row_key, n_words, n_hit, items): one row for each row of *docs*.

    Words are runs of letters, digits and non-ASCII characters with ASCII
    capitals lowered.  ``n_hit`` counts the document's words inside any
    occurrence of a window, ``items`` lists the ids of the items with
    occurring windows as sorted strings.  NULL and blank texts have no words,
    and such items no windows; an item without an id marks words but isn't
    listed.  Repeated documents and items change nothing for the others.
    """
    lake.shared_dir(docs.sparkSession)
    cut = (items.select(F.col(item_id).cast("string").alias("item_id"),
                        F.inline(item_windows(F.col(item_text), window, shingle)))
           .distinct().checkpoint())
    windows = cut.select("words", "shingles").distinct()
    size = F.size("words")
    length = F.when(size == window, min(shingle, window)).otherwise(size).alias("length")
    shingles = windows.select("words", F.inline("shingles"))
    counts = _shingle_counts(docs, text, _sought(shingles.select("hash", length, size.alias("size")), window))
    prefixes = (shingles.join(counts, "hash", "left").groupBy("words")
                .agg(F.min(F.struct("count", "at", "hash")).alias("rarest"),
                     F.count_if(F.col("count").isNull()).alias("missing"))
                .where(F.col("missing") == 0).select("words", "rarest.hash", F.col("rarest.at").alias("offset"))
                .checkpoint())

    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                        row_key(doc_id, text).alias("row_key"),
                        _places(text, _sought(prefixes.select("hash", length, size.alias("size")), window)).alias("found"))
            .select("row", "doc_id", "row_key", "found.*").checkpoint())
    begin = F.col("at") - F.col("offset")
    occurrences = (rows.select("row", "n_words", F.inline("places")).join(prefixes, "hash")
                   .where((begin >= 0) & (begin + size <= F.col("n_words")) & F.when(
                       F.col("inside") >= F.col("offset"),
                       F.slice("around", F.col("inside") - F.col("offset") + 1, size) == F.col("words")))
                   .select("row", "words", begin.alias("begin"), (begin + size).alias("end")).checkpoint())

    before = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_words = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
    hit = (occurrences.select("row", "begin", "end").distinct().select("row", new_words.alias("n"))
           .groupBy("row").agg(F.sum("n").alias("n_hit")))
    listed = (occurrences.select("row", "words").distinct().join(cut.select("item_id", "words"), "words")
              .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return rows.select("row", "doc_id", "row_key", "n_words").join(
        hit.join(listed, "row"), "row", "left").select(
        "doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
