"""Scan for secrets: keyword prefilter, anchored patterns, checksums.

One Aho-Corasick pass finds the places where a secret's keyword stands, for
all kinds at once.  A kind's regular expression is tried only there,
anchored at the keyword, and tokens that carry a checksum must pass it.
Long hexadecimal strings have no keyword; any run of 32 digits covers two
neighbouring multiples of 16, so their pattern is tried only around places
where both hold a digit.

Patterns look at ASCII characters alone and run on UTF-8 bytes; spans are
given in characters (code points), end exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text import Texts, slices

SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?-i:([A-Za-z0-9+/_.=-]+))""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED = re.compile(rb"(?:gh[opusr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
#: A key up to its end line; without one, the base64 lines that follow (a short one only as the last).
PRIVATE_KEY = re.compile(rb"""
    -----BEGIN\x20((?:[A-Z0-9]+\x20)*PRIVATE\x20KEY)-----
    (?: (?:[^-]++ | (?!-----(?:BEGIN|END)\x20)-)*+ -----END\x20\1-----
      | (?:(?:\s|\\[nr])*+ (?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+
        (?:(?:[\s"'>]|\\[nr])*+ [A-Za-z0-9+/]{16,}+ =*+)++
        (?:(?:\r?\n|\\n)[\x20\t"'>]*+ [A-Za-z0-9+/]++ =*+ (?=[\x20\t]*(?:[\r\n"'\\]|\Z)))?+
    )?+""", re.VERBOSE)

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "checked", "private_key")
BASE_KINDS = KINDS[:3]
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("gho_", "ghp_", "ghu_", "ghs_", "ghr_", "npm_"),
    "private_key": ("-----begin ",),
}
_DIGITS62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_BYTE = np.isin(np.arange(256), list(b"0123456789abcdef"))


def base62_crc32(secret: bytes) -> bytes:
    """The checksum at the end of prefixed access tokens: CRC-32 of the random part in six base-62 digits."""
    n, out = zlib.crc32(secret), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        out = _DIGITS62[d] + out
    return out.encode()


#: For each kind with keywords: its pattern and what a match must satisfy.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "checked": (CHECKED, lambda m: base62_crc32(m[1]) == m[2]),
    "private_key": (PRIVATE_KEY, lambda m: True),
}


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for w in words:
            automaton.add_word(w, (kind, len(w)))
    automaton.make_automaton()
    return automaton


def _hex_runs(raw: bytes, least: int = 32, step: int = 16) -> Iterator[tuple[int, int]]:
    data = np.frombuffer(raw, dtype=np.uint8)
    sampled = _HEX_BYTE[data[::step]]
    reached = 0
    for i in np.flatnonzero(sampled[1:] & sampled[:-1]).tolist():
        at = i * step
        if at < reached or not _HEX_BYTE[data[at:at + step]].all():
            continue
        while _HEX_BYTE[raw[at - 1]]:  # ends at the line feed before the text
            at -= 1
        reached = HEX.match(raw, at).end()
        if reached - at >= least:
            yield at, reached


def find_secrets(texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of the secrets of each text, by start and then kind; none for NULL."""
    t = Texts(texts)
    found = [("hex", a, b) for a, b in _hex_runs(t.raw)]
    reached = dict.fromkeys(KEYWORDS, 0)
    # Latin-1 gives each byte one character, so the automaton's positions are byte positions.
    hits = [(end + 1 - size, kind) for end, (kind, size) in _keywords().iter(t.joined.decode("latin-1"))]
    hits.sort()
    ends = t.row_end[np.searchsorted(t.row_end, [start for start, _ in hits], side="right")].tolist() if hits else []
    for (start, kind), end in zip(hits, ends):
        pattern, valid = RULES[kind]
        if start >= reached[kind] and (m := pattern.match(t.raw, start, end)):
            reached[kind] = m.end()
            if valid(m):
                found.append((kind, start, m.end()))
    out: list[list[tuple[str, int, int]]] = [[] for _ in range(len(t))]
    if not found:
        return out
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    rows = np.searchsorted(t.row_start, [x[1] for x in found], side="right") - 1
    characters = None
    for r, (kind, a, b) in zip(rows.tolist(), found):
        if characters is None or characters[0] != r:
            text = t.data[t.row_start[r]:t.row_end[r]]
            characters = r, np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
        at = int(t.row_start[r])
        out[r].append((kind, int(characters[1][a - at]), int(characters[1][b - at])))
    return out


def secret_spans(text: Column | str) -> Column:
    """Column expression: the secrets of each text as an array of (kind, start, end); empty for NULL."""
    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            spans = [s for a, b in slices(texts) for s in find_secrets(texts[a:b])]
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], dtype=object)

    return scan(text)


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """*text* with each stretch of secrets replaced by the kind of its first one in brackets."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, a, b in spans:
        if a >= at:
            parts += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """*docs* with the secrets in its text column replaced by ``[kind]``; other texts and NULL stay as they are."""
    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            spans = [s for a, b in slices(texts) for s in find_secrets(texts[a:b])]
            yield pd.Series([redacted(t, s) for t, s in zip(texts, spans)], dtype=object)

    return docs.withColumn(text, redact(F.col(text)))
