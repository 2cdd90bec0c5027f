"""Byte-level BPE: texts to token ids and back.

Texts of ordinary length are encoded where they are.  A longer text is cut
into overlapping chunks that are pre-tokenised in parallel.  A chunk starts
at an arbitrary place, so its first boundaries may be wrong, but the split
pattern never looks back: from the first boundary that it shares with the
chunk before it, both agree.  There the chunks are stitched, and the pieces
between the stitches are encoded in parallel.  A text with a chunk that
shares no boundary within the overlap (one endless word) is encoded whole.

Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.text import slices

#: Contractions, letters, digits and other signs, each with one leading space, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of the next chunk that it also reads.
CHUNK, OVERLAP = 1 << 16, 1 << 12


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file of ranks (one base64 token and its rank a line) to the executors.

    The file is as large as the vocabulary, about a megabyte, whatever the data.
    """
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


@cache
def _encoding(ranks: bytes, split: str) -> tiktoken.Encoding:
    merges = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines()) if t}
    return tiktoken.Encoding("vocabulary", pat_str=split, mergeable_ranks=merges, special_tokens={})


def _decode(encoding: tiktoken.Encoding, ids: np.ndarray | None) -> bytes:
    return encoding.decode_bytes(ids.tolist()) if ids is not None and len(ids) else b""


def encode_texts(text: Column | str, vocabulary: Broadcast, split: str = SPLIT) -> Column:
    """Column expression: (ids, decoded) of each text, its token ids and the bytes that these decode to.

    NULL has no ids; strings of special tokens are ordinary text.
    """
    @F.pandas_udf("struct<ids:array<int>,decoded:binary>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(vocabulary.value, split)
        for batch in batches:
            texts = batch.tolist()
            for a, b in slices(texts):  # ids as Python objects take many times the text's size
                ids = [np.array(encoding.encode_ordinary(t) if t else [], dtype=np.int32) for t in texts[a:b]]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series([_decode(encoding, i) for i in ids], dtype=object)})

    return encode(text)


def decode_ids(ids: Column | str, vocabulary: Broadcast, split: str = SPLIT) -> Column:
    """Column expression: the joined bytes of each row's tokens."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(vocabulary.value, split)
        for batch in batches:
            yield pd.Series([_decode(encoding, i) for i in batch], dtype=object)

    return decode(ids)


def boundaries(chunk: str, head: int, tail: int, split: str = SPLIT) -> tuple[list[int], list[int]]:
    """Starts of pre-tokens below *head*, and from *tail* on as distances from it, in a chunk read from its start."""
    starts = [m.start() for m in regex.finditer(split, chunk)]
    return [s for s in starts if s < head], [s - tail for s in starts if s >= tail]


def _chunks(text: Column, chunk: int, overlap: int) -> Column:
    @F.pandas_udf("array<struct<n:int,body:string,ahead:string>>")
    def cut(batch: pd.Series) -> pd.Series:
        return pd.Series([[{"n": i // chunk, "body": t[i:i + chunk], "ahead": t[i + chunk:i + chunk + overlap]}
                           for i in range(0, len(t), chunk)] for t in batch], dtype=object)

    return cut(text)


def _edges(split: str) -> Column:
    """The pre-token starts of a chunk that its neighbours see as well."""
    @F.pandas_udf("struct<head:array<int>,tail:array<int>>")
    def edges(body: pd.Series, ahead: pd.Series) -> pd.DataFrame:
        both = [boundaries(b + a, OVERLAP, len(b), split) for b, a in zip(body, ahead)]
        return pd.DataFrame({"head": [x[0] for x in both], "tail": [x[1] for x in both]})

    return edges("body", "ahead")


def _encode_long(texts: DataFrame, vocabulary: Broadcast, split: str, chunk: int) -> DataFrame:
    """(text_key, ids) of the long texts in (text_key, text)."""
    cut = (texts.select("text_key", F.inline(_chunks(F.col("text"), chunk, OVERLAP)))
           .repartition(F.col("text_key"), F.col("n"))
           .withColumn("edges", _edges(split)))
    edges = cut.select("text_key", "n", "edges.head", "edges.tail")
    before = edges.select("text_key", (F.col("n") + 1).alias("n"), F.col("tail").alias("before"))
    # Where each chunk but the first takes over from the one before it; NULL if they never agree.
    stitches = edges.join(before, ["text_key", "n"]).select(
        "text_key", "n", F.array_min(F.array_intersect("head", "before")).alias("take_over"))
    whole = stitches.where(F.col("take_over").isNull()).select("text_key").distinct()
    next_one = stitches.select("text_key", (F.col("n") - 1).alias("n"), F.col("take_over").alias("hand_over"))
    pieces = (cut.join(stitches, ["text_key", "n"], "left").join(next_one, ["text_key", "n"], "left")
              .join(whole, "text_key", "left_anti")
              .select("text_key", "n", F.concat(
                  F.expr("substring(body, coalesce(take_over, 0) + 1)"),
                  F.expr("substring(ahead, 1, coalesce(hand_over, 0))")).alias("piece")))
    endless = texts.join(whole, "text_key").select("text_key", F.lit(0).alias("n"), F.col("text").alias("piece"))
    encoded = pieces.unionByName(endless).select("text_key", "n", encode_texts("piece", vocabulary, split)["ids"].alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "ids")))
    return encoded.groupBy("text_key").agg(F.flatten(ordered["ids"]).alias("ids"))


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text: str = "text",
                     split: str = SPLIT, chunk: int = CHUNK) -> DataFrame:
    """*docs* with ``ids``, the token ids of a text, and ``decoded``, the bytes that these decode to.

    They replace columns of these names.  NULL and empty texts have no ids.
    Copies of a long text are encoded once.
    """
    docs = docs.drop(*({"ids", "decoded"} - {text}))
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = docs.where(~is_long).withColumn("_encoded", encode_texts(F.col(text), vocabulary, split))
    long = docs.where(is_long).withColumn("_text_key", F.sha2(text, 256))
    texts = long.select(F.col("_text_key").alias("text_key"), F.col(text).alias("text")).dropDuplicates(["text_key"])
    encoded = _encode_long(texts, vocabulary, split, chunk).select(
        F.col("text_key").alias("_text_key"),
        F.struct("ids", decode_ids("ids", vocabulary, split).alias("decoded")).alias("_encoded"))
    both = short.unionByName(long.join(encoded, "_text_key").drop("_text_key"))
    return both.select("*", "_encoded.*").drop("_encoded")
