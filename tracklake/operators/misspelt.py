"""Pairs of texts that differ in one or two characters, found without comparing all pairs.

A text is cut into one segment more than edits are allowed, so one segment stays
whole, and it can only have moved as far as the edits before it allow.  Songs meet on
a whole segment of the title together with one of the artist, for each way to
share the edits between the two.  A frequent artist or title alone never brings
songs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _segment(text: Column, size: Column, edits: int, i: int, shift: int = 0) -> Column:
    """The *i*-th segment of a text of *size* characters, read from *text* at *shift* characters further on."""
    begin, end = (F.floor(size * k / (edits + 1)).cast("int") for k in (i, i + 1))
    return F.substring(text, begin + shift + 1, end - begin)


def _kept(text: str, edits: int) -> list[Column]:
    """What an indexed text offers: its length and segments."""
    size = F.char_length(text)
    return [F.concat_ws("|", F.lit(i), size, _segment(F.col(text), size, edits, i)) for i in range(edits + 1)]


def _sought(text: str, edits: int) -> list[Column]:
    """What texts within *edits* edits of this one may offer, NULL where no text can be so short.

    With i edits before a segment at most and the others behind it, it lies at
    most i characters off from the beginning and the rest from the end.
    """
    out = []
    for longer in range(-edits, edits + 1):  # this text has so many characters more than the other
        size = F.char_length(text) - longer
        for i in range(edits + 1):
            for shift in range(max(-i, longer - (edits - i)), min(i, longer + edits - i) + 1):
                begin = F.floor(size * i / (edits + 1)).cast("int") + shift
                out.append(F.when((size >= 0) & (begin >= 0), F.concat_ws("|", F.lit(i), size, _segment(F.col(text), size, edits, i, shift))))
    return out


def _keys(first: str, second: str, offers) -> Column:
    return F.array_distinct(F.array_compact(F.array(*[
        F.concat(F.lit(f"{a}#"), x, F.lit("\n"), y)
        for a in range(EDITS + 1) for x in offers(first, a) for y in offers(second, EDITS - a)])))


def misspelt_pairs(asked: DataFrame, known: DataFrame, first: str, second: str) -> DataFrame:
    """Pairs of *asked* and *known* rows whose two texts take one or two edits together.

    Both have distinct rows of the text columns *first* and *second* without
    NULLs.  Those of *known* come out as ``known_<name>``, and ``distance`` is
    the number of inserted, deleted or replaced characters.
    """
    left = asked.select(first, second, F.explode(_keys(first, second, _sought)).alias("key"))
    right = known.select(F.col(first).alias(f"known_{first}"), F.col(second).alias(f"known_{second}"),
                         F.explode(_keys(first, second, _kept)).alias("key"))
    edits = [F.levenshtein(c, f"known_{c}", EDITS) for c in (first, second)]
    pairs = left.join(right, "key").withColumn("distance", F.when((edits[0] >= 0) & (edits[1] >= 0), edits[0] + edits[1]))
    return pairs.where(F.col("distance").between(1, EDITS)).drop("key").distinct()
