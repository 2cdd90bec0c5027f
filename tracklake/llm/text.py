"""Words of many texts at once, found with numpy on their UTF-8 bytes.

The operators here read whole texts inside Arrow batches.  A :class:`Texts`
joins a bounded slice of a batch into one byte string with a line feed
around every text, so one vectorised pass finds the words of all of them
and no word reaches from one text into the next.  Both word classes in
use (ASCII white space as the separator, or everything but letters,
digits and non-ASCII characters) can be told from single UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

#: Bytes of text that one vectorised pass handles; a longer text is a pass of its own.
SLICE_BYTES = 2 << 20
#: Texts in a slice at most.
SLICE_TEXTS = 20_000
#: Words hashed at a time, so that memory follows this number and not the text's length.
HASH_BLOCK = 200_000

_BYTES = np.arange(256)
#: Bytes of words separated by white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of letters, digits and non-ASCII characters (capitals are lowered first).
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_STEP = 0x9E3779B97F4A7C15
_ODD = 0xD6E8FEB86659FD93
_U64 = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (two multiply-and-shift steps)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_STEP))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTable:
    """Powers of the hash's base and of its inverse, grown when a longer block asks for them."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(cls.up):
            if count > 2 * SLICE_BYTES:
                return _powers(_ODD, count), _powers(pow(_ODD, -1, 1 << 64), count)
            cls.up, cls.down = _powers(_ODD, count), _powers(pow(_ODD, -1, 1 << 64), count)
        return cls.up, cls.down


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, limit: int | None = None) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each of the ordered, non-overlapping spans, or of its first *limit* bytes."""
    out = np.empty(len(start), dtype=np.uint64)
    if limit:
        end = np.minimum(end, start + limit)
    for lo in range(0, len(start), HASH_BLOCK):
        s, e = start[lo:lo + HASH_BLOCK], end[lo:lo + HASH_BLOCK]
        base = int(s[0])
        part = data[base:int(e[-1])]
        up, down = _PowerTable.get(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_LETTER[part] * up[:len(part)], out=total[1:])
        out[lo:lo + HASH_BLOCK] = (total[e - base] - total[s - base]) * down[s - base] + (e - s).astype(np.uint64)
    return mix(out)


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of *texts* of about *limit* characters each, or of one longer text."""
    lo = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > lo and (size + n > limit or i - lo == SLICE_TEXTS):
            yield lo, i
            lo, size = i, 0
        size += n + 1
    if lo < len(texts):
        yield lo, len(texts)


class Texts:
    """A slice of texts with the positions of their words.

    NULL counts as empty.  *word* says which bytes belong to words; with
    *lower*, ASCII capitals are lowered before words are found.
    """

    def __init__(self, texts: Sequence[str | None], word: np.ndarray = NOT_SPACE, lower: bool = True):
        parts = [t.encode("utf-8", "replace") if t else b"" for t in texts]
        self.raw = b"\n" + b"\n".join(parts) + b"\n"
        self.joined = self.raw.lower() if lower else self.raw
        self.data = np.frombuffer(self.joined, dtype=np.uint8)
        length = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        self.row_end = np.cumsum(length + 1)
        self.row_start = self.row_end - length
        inside = word[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        #: Index of each text's first word, and of the word after its last.
        self.first = np.searchsorted(self.start, self.row_start)
        self.last = np.searchsorted(self.start, self.row_end)

    def __len__(self) -> int:
        return len(self.row_start)

    @cached_property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.last - self.first)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.last - self.first

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.start, self.end)

    def runs(self, length: int) -> np.ndarray:
        """Indices of the words at which *length* words of one text begin."""
        if length == 1:
            return np.arange(len(self.start))
        if len(self.start) < length:
            return np.empty(0, dtype=np.int64)
        return np.flatnonzero(self.row[length - 1:] == self.row[:len(self.row) - length + 1])

    def run_hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """A hash of the *length* words from each index of *at*; the length is part of it."""
        return combine([self.hashes[at + j] for j in range(length)])

    def seen_before(self, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For runs of words from the indices *at*: is it a repeat within its text, and does its text repeat it at all?"""
        key = mix(hashes + (self.row[at].astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        repeat, repeated = np.zeros(len(at), dtype=bool), np.zeros(len(at), dtype=bool)
        repeat[order[1:]] = same
        repeated[order[1:]] |= same
        repeated[order[:-1]] |= same
        return repeat, repeated

    def per_text(self, of_bytes: np.ndarray) -> np.ndarray:
        """How many bytes of each text satisfy a mask over :attr:`data`."""
        total = np.concatenate([[0], np.cumsum(of_bytes, dtype=np.int64)])
        return total[self.row_end] - total[self.row_start]

    def word(self, i: int) -> str:
        return self.joined[self.start[i]:self.end[i]].decode("utf-8")


def combine(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long lists of word hashes."""
    out = np.full(len(hashes[0]), len(hashes), dtype=np.uint64)
    for h in hashes:
        out = mix(out * np.uint64(_ODD) + h)
    return out
