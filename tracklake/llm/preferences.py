"""Preference data for training on pairs of conversations.

A pair holds a chosen and a rejected conversation that begin alike.  The
turns they share at the start are rendered once, as the prompt; what follows
in each is its completion.  A completion is a list of text pieces, each
marked whether the loss counts it: the words of the assistant and the end
of its turns count, role headers and other speakers don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: Text before a turn (with its role) and after it.
HEADER, FOOTER = "<|%s|>\n", "<|end|>\n"


def _header(turn: Column) -> Column:
    return F.format_string(HEADER, F.coalesce(turn["role"], F.lit("")))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(FOOTER))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations share from the start on (role and text equal, or both NULL)."""
    first_other = F.array_position(F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(chosen)).cast("int")


def completion(turns: Column, after: Column) -> Column:
    """The turns behind the first *after* ones as pieces of (text, counts)."""
    rest = F.filter(turns, lambda _, i: i >= after)
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("counts")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == ASSISTANT, F.lit(False)).alias("counts")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """*pairs* with ``prompt`` and ``prompt_turns`` added and both conversations turned into masked completions.

    The conversations are arrays of (role, text) turns; NULL counts as one
    without turns.  Equal conversations are all prompt and have empty
    completions.  Other columns stay; a ``prompt`` or ``prompt_turns`` that is
    already there is replaced.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = {f"_{c}_turns": F.coalesce(
        F.transform(F.col(c), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), none)
        for c in (chosen, rejected)}
    a, b = map(F.col, turns)
    new = {"prompt_turns", "prompt", chosen, rejected}
    found = pairs.withColumns(turns).withColumn("_shared", shared_turns(a, b))
    prompt = F.transform(F.slice(a, F.lit(1), F.col("_shared")), lambda t: F.concat(_header(t), _body(t)))
    return found.select(*(c for c in pairs.columns if c not in new), F.col("_shared").alias("prompt_turns"),
                        F.array_join(prompt, "").alias("prompt"), completion(a, F.col("_shared")).alias(chosen),
                        completion(b, F.col("_shared")).alias(rejected))
