"""Quality rules as a short-circuit cascade.

A text is kept if it breaks no rule, so the order of the rules changes the
cost but not the outcome.  On a sample, each rule's cost (seconds a text)
and selectivity (share of texts it rejects) are measured; the cascade then
runs the rules by rejections for each second spent, each only on the texts
that passed the ones before.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text import NOT_SPACE, Texts, slices

#: Documents on which costs and selectivities are measured, about.
SAMPLE_ROWS = 2_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LETTERS, _CAPITALS, _SMALL = re.compile(r"[^\W\d_]+"), re.compile("[A-Z]+"), re.compile("[a-z]+")
#: Thai, Lao, Myanmar and Khmer letters, kana, and Chinese characters, with the marks that stand among them.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff00-\uff65\U00020000-\U0003ffff]+")
#: Characters of these scripts that make a word, about.
_UNSPACED_WORD = 3
_RUN = 5


def text_counts(texts: list[str | None]) -> pd.DataFrame:
    """:data:`COUNTS` of each text, all zero for NULL.

    Words are separated by white space.  ``word_chars`` are the characters in
    words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with
    a word that equal an earlier line, and ``n_repeat_words`` the words inside
    runs of five words that the text holds more than once.
    """
    t = Texts(texts, lower=False)
    inside = NOT_SPACE[t.data]
    runs = t.runs(_RUN)
    _, repeated = t.seen_before(runs, t.run_hashes(runs, _RUN))
    covered = np.zeros(len(t.start), dtype=bool)
    for j in range(_RUN):
        covered[runs[repeated] + j] = True
    lines = []
    for text in texts:
        seen: Counter[str] = Counter((text or "").split("\n"))
        lines.append(sum(n - 1 for line, n in seen.items() if n > 1 and _WORD.search(line)))
    return pd.DataFrame({
        "n_words": t.n_words,
        "word_chars": t.per_text(inside & ((t.data & 0xC0) != 0x80)),
        "n_symbols": t.per_text(_SYMBOL[t.data]),
        "n_dup_lines": lines,
        "n_repeat_words": np.bincount(t.row, weights=covered, minlength=len(t)).astype(np.int64),
    }, columns=list(COUNTS))


def counts(text: Column | str) -> Column:
    """Column expression: a struct of :data:`COUNTS`."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [text_counts(texts[a:b]) for a, b in slices(texts)]
            yield pd.concat(parts) if parts else pd.DataFrame(columns=list(COUNTS), dtype="int64")

    return count(text)


def _length(pattern: re.Pattern[str], text: str) -> int:
    """Characters of *text* in matches of *pattern*."""
    return sum(map(len, pattern.findall(text)))


def _odd_word_length(text: str) -> bool:
    """Are the words too short or too long on average?  In scripts without spaces, a few characters count as a word."""
    words = _WORD.findall(text)
    unspaced = _length(_UNSPACED, text)
    n = len(words) + unspaced / _UNSPACED_WORD
    return bool(words) and not 2 <= sum(map(len, words)) / n <= 20


def _one_word_repeated(text: str) -> bool:
    words = _WORD.findall(text)
    return len(words) >= 20 and Counter(words).most_common(1)[0][1] > 0.3 * len(words)


#: Rules by name: true for a text to reject.
RULES: dict[str, Callable[[str], bool]] = {
    # Over one sign for each three words.
    "symbols": lambda t: 3 * sum(map(t.count, "#*$%&|<>{}")) > t.count(" ") + 1,
    # Most lines break off with dots.
    "cut_off_lines": lambda t: 2 * (t.count("...\n") + t.endswith("...")) > t.count("\n") + 1,
    # Mostly capitals, as in shouting.
    "capitals": lambda t: len(t) >= 50 and _length(_CAPITALS, t) > _length(_SMALL, t),
    "word_length": _odd_word_length,
    "one_word": _one_word_repeated,
    # Less than half of the characters are letters.
    "letters": lambda t: 2 * _length(_LETTERS, t) < len(t) - t.count(" "),
}


def cheapest_order(docs: DataFrame, text: str = "text", rules: dict[str, Callable[[str], bool]] = RULES,
                   rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections for each second, measured on about *rows* documents all over the table."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, out = batch["text"].fillna("").tolist(), []
            for name, rejects in rules.items():
                began = time.perf_counter()
                out.append((name, sum(map(rejects, texts)), time.perf_counter() - began))
            yield pd.DataFrame(out, columns=["rule", "rejected", "seconds"])

    share = min(1.0, rows / max(docs.count(), 1))
    measured = (docs.select(F.col(text).alias("text")).sample(share, seed=1)
                .mapInPandas(measure, "rule string, rejected long, seconds double")
                .groupBy("rule").agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("worth")))
    worth = {r["rule"]: r["worth"] for r in measured.collect()}
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def passes(text: Column | str, order: list[str], rules: dict[str, Callable[[str], bool]] = RULES) -> Column:
    """Column expression: true for texts that break no rule; NULL counts as empty, which breaks none."""
    @F.pandas_udf("boolean")
    def cascade(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            left = range(len(texts))
            for name in order:
                left = [i for i in left if not rules[name](texts[i])]
            kept = np.zeros(len(texts), dtype=bool)
            kept[list(left)] = True
            yield pd.Series(kept)

    return cascade(text)
