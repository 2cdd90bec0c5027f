"""Repair of conversations: faults of their turns, and the cheapest edits to a valid order of roles.

The edits of :mod:`tracklake.llm.edit_audits` depend on all turns before, yet no
task takes a whole conversation.  Turns are numbered in order and cut into pieces
of equal length.  A conversation inside one piece is solved there; one that runs
over an edge gives, for each piece, the best edits between all pairs of states,
and only these summaries meet.  The texts stay in Spark's own rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.edit_audits import NOTHING, SOUND, TRUNCATED, USELESS, best_edits, joined_edits, part_edits, written_turns
from tracklake.llm.order import numbered
from tracklake.sources import lake

#: Turns in a piece.
PIECE = 1024
_TEXT = r"[^\x20\x09-\x0D]"
_COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"
_SLICE = "conv string, first_at long, whole boolean, start string, end string, cost long, audit string, illegal long"
SLICE_COLUMNS = ["conv", "first_at", "whole", "start", "end", "cost", "audit", "illegal"]


def _orderly(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _piece_edits(turns: pd.DataFrame) -> pd.DataFrame:
    """Solve the turns of a piece, conversation by conversation."""
    turns, out = turns.sort_values("at"), []
    conv, at = turns["conv"].tolist(), turns["at"].tolist()
    judged = list(zip(turns["initial"].tolist(), turns["severity"].tolist()))
    starts = [i for i in range(len(conv)) if not i or conv[i] != conv[i - 1]] + [len(conv)]
    for a, b in zip(starts, starts[1:]):
        part = judged[a:b]
        illegal = sum(not _orderly(x[0], y[0]) for x, y in zip(part, part[1:]))
        ends = (illegal, part[0][0], part[-1][0])
        if a and b < len(conv):
            cost, audit, end = best_edits(part)
            out.append((conv[a], at[a], True, NOTHING, end, cost, audit, *ends))
        else:
            out += [(conv[a], at[a], False, *edits, *ends) for edits in part_edits(part)]
    return pd.DataFrame(out, columns=[*SLICE_COLUMNS, "opens", "closes"])


def _join_pieces(parts: pd.DataFrame) -> pd.DataFrame:
    """Choose the edits of each piece of one conversation."""
    pieces = [p for _, p in parts.groupby("first_at", sort=True)]
    cost, slices = joined_edits([list(zip(p["start"], p["end"], p["cost"].tolist(), p["audit"])) for p in pieces])
    heads = [p.iloc[0] for p in pieces]
    seams = [0] + [int(not _orderly(x["closes"], y["opens"])) for x, y in zip(heads, heads[1:])]
    return pd.DataFrame([(h["conv"], h["first_at"], False, start, end, 0 if i else cost, audit, h["illegal"] + seams[i])
                         for i, (h, (start, end, audit)) in enumerate(zip(heads, slices))],
                        columns=SLICE_COLUMNS)


def _written(slices: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is written at each turn."""
    for batch in slices:
        found = [(first + i, whole, turns) for first, whole, start, end, audit in
                 zip(batch["first_at"], batch["whole"], batch["start"], batch["end"], batch["audit"])
                 for i, turns in enumerate(written_turns(start, end, audit)) if turns]
        yield pd.DataFrame({"at": [f[0] for f in found], "whole": [f[1] for f in found],
                            "turns": pd.Series([[{"own": o, "role": r} for o, r in f[2]] for f in found], dtype=object)})


def _faults(turns: DataFrame) -> DataFrame:
    """(conv, conv_id, at, turn, initial, fault) of numbered turns; a turn has its first fault only."""
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    narrow = turns.select("conv", "conv_id", "at", "turn", F.substring("role", 1, 1).alias("initial"), said.alias("said"),
                          F.col("text").rlike(_TEXT).alias("filled"), F.col("text").rlike(_COMPLETE).alias("complete"))
    # Places are unique, so the join has no frequent key, however often a text is repeated.
    first = narrow.groupBy("conv", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = (F.when(~F.col("filled"), "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("complete"), "truncated"))
    return narrow.join(first, "at", "left").select("conv", "conv_id", "at", "turn", "initial", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The findings on each conversation, and the turns after the repair.

    The first table has a row for each conversation of *turns*: ``conv_id``;
    ``gaps``, the numbers missing between its first and last turn; how many
    turns are ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no closing mark), counting the first that holds; how many
    neighbours stand in an ``illegal`` order; and ``cost`` and ``audit`` of
    the repair.  The second has ``conv_id``, ``at`` and ``place`` (the order),
    ``role`` and ``text``, and ``whole``, which is false for conversations
    that may go on in another piece.

    Turns are taken by number, NULL first, ties by role and text.  A NULL role
    or text counts as empty; rows without a conversation's id are one
    conversation.  An empty table gives two empty ones.
    """
    lake.shared_dir(turns.sparkSession)
    rows = numbered(turns.select(
        F.col(conv_id).alias("conv_id"), F.coalesce(F.concat(F.lit("="), F.col(conv_id).cast("string")), F.lit("")).alias("conv"),
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")),
        "conv", "turn", "role", "text")
    faults = _faults(rows).checkpoint()
    severity = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(USELESS)
    parts = (faults.select("conv", "at", "initial", severity.alias("severity"), F.floor(F.col("at") / PIECE).alias("piece"))
             .groupBy("piece").applyInPandas(_piece_edits, f"{_SLICE}, opens string, closes string").checkpoint())
    slices = parts.where("whole").select(*SLICE_COLUMNS).unionByName(
        parts.where("not whole").groupBy("conv").applyInPandas(_join_pieces, _SLICE)).checkpoint()

    counts = faults.groupBy("conv", "conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    audits = slices.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("first_at", "audit")))["audit"], "").alias("audit"))
    edits = slices.select("first_at", "whole", "start", "end", "audit").mapInPandas(
        _written, "at long, whole boolean, turns array<struct<own:boolean,role:string>>")
    repaired = (rows.join(edits, "at").select("conv_id", "at", "whole", "role", "text", F.posexplode("turns").alias("place", "new"))
                .select("conv_id", "at", "place", F.coalesce("new.role", "role").alias("role"),
                        F.when(F.col("new.own"), F.col("text")).otherwise("").alias("text"), "whole"))
    return counts.join(audits, "conv").drop("conv"), repaired


def _stream_digests(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of conversations whose blocks follow each other."""
    current, digest = None, None
    for batch in blocks:
        done = []
        for key, block in zip(batch["key"], batch["block"]):
            if key == current:
                digest.update(b"\n")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            digest.update(block.encode())
        yield pd.DataFrame(done, columns=["key", "digest"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "digest"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of each repaired conversation, a line ``role:text`` for each turn.

    Lines are joined piece by piece; the digest of a long conversation then
    reads its pieces in order and holds one batch of them at a time.
    """
    line = F.struct("at", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    blocks = repaired.groupBy("conv_id", "whole", F.floor(F.col("at") / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list(line))["line"], "\n").alias("block"))
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key")
    kind = repaired.schema["conv_id"].dataType.simpleString()
    long = (blocks.where("not whole").select(key, "piece", "block").repartition("key").sortWithinPartitions("key", "piece")
            .mapInPandas(_stream_digests, "key string, digest string"))
    return blocks.where("whole").select("conv_id", F.sha2("block", 256).alias("digest")).unionByName(
        long.select(F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(kind).alias("conv_id"), "digest"))
