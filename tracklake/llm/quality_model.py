"""Quality classifier: a generalised additive model with pairwise interactions.

A text becomes a few numbers, each cut into bins.  The model is a lookup
table for each feature and for a few pairs of features, and a score is the
sum of one entry from each.  The tables are learned by boosting: again and
again, feature by feature, a tree of depth two over the feature's bins is
fitted to what the model still gets wrong, and a fraction of it is added to
the feature's table.  Pairs follow in the same way, chosen by how much a
tree with one cut on either feature explains of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.labelled import labelled_sample
from tracklake.llm.text import Texts, slices

#: Labelled documents to fit on, at most.
TRAINING_ROWS = 20_000
BINS, ROUNDS, RATE, PAIRS, RIDGE = 32, 150, 0.15, 6, 2.0

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "marks", "distinct_words", "repeated_runs",
            "stutter", "words_per_line", "short_words", "non_ascii")


def _is(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_SYMBOL, _MARK, _DIGIT = _is(b"#*$%&|<>{}[]~^@_=+\\/"), _is(b"!?"), _is(b"0123456789")
_CAPITAL, _SMALL = _is(bytes(range(65, 91))), _is(bytes(range(97, 123)))


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; all zero for a text without words."""
    t = Texts(texts)
    raw = np.frombuffer(t.raw, dtype=np.uint8)
    n, words = len(t), np.maximum(t.n_words, 1)
    size = np.maximum(t.row_end - t.row_start, 1)

    def share(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.bincount(t.row[at], weights=flags, minlength=n) / words

    every = np.arange(len(t.start))
    repeat, _ = t.seen_before(every, t.hashes)
    runs = t.runs(5)
    run_repeat, _ = t.seen_before(runs, t.run_hashes(runs, 5))
    length = t.end - t.start
    stutter = np.zeros(len(every), dtype=bool)
    stutter[1:] = (t.hashes[1:] == t.hashes[:-1]) & (t.row[1:] == t.row[:-1])
    capitals, small = t.per_text(_CAPITAL[raw]), t.per_text(_SMALL[raw])
    out = np.column_stack([
        np.log1p(t.n_words), share(length, every), t.per_text(_SYMBOL[raw]) / size, capitals / np.maximum(capitals + small, 1),
        t.per_text(_DIGIT[raw]) / size, t.per_text(_MARK[raw]) / size, 1 - share(repeat, every), share(run_repeat, runs),
        share(stutter, every), np.log(words / (1 + t.per_text(raw == 10))), share(length <= 3, every),
        t.per_text(raw >= 0x80) / size])
    out[t.n_words == 0] = 0
    return out


def _steps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a regression tree of *depth* over ordered bins with gradient and curvature sums."""
    if depth and len(g) > 1:
        gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = gl ** 2 / (hl + RIDGE) + (g.sum() - gl) ** 2 / (h.sum() - hl + RIDGE)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g.sum() ** 2 / (h.sum() + RIDGE) + 1e-9:
            return np.concatenate([_steps(g[:cut], h[:cut], depth - 1), _steps(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + RIDGE))


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values per pair of bins of the best tree with one cut on either feature."""
    def corners(x: np.ndarray) -> list[np.ndarray]:
        c = x.cumsum(0).cumsum(1)
        a, left, top = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return [a, left - a, top - a, c[-1, -1] - left - top + a]

    gs, hs = corners(g), corners(h)
    gain = sum(a ** 2 / (b + RIDGE) for a, b in zip(gs, hs))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    a, b, c, d = (x[i, j] / (y[i, j] + RIDGE) for x, y in zip(gs, hs))
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = a, b, c, d
    return float(gain[i, j]), out


@dataclass
class LookupModel:
    """Bin edges, lookup tables and the score that all texts start from."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.start)
        for j, table in enumerate(self.tables):
            total += table[b[j]]
        for (i, j), table in self.pairs.items():
            total += table[b[i], b[j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> LookupModel:
    """Learn the tables; without rows of both labels, the score is the share of label 1 (one half without rows)."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = LookupModel(start=float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model
    grid = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(x[:, j], grid)) for j in range(x.shape[1])]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    b, total = model.bins(x), np.full(len(y), model.start)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            g, h = (np.bincount(b[j], weights=w, minlength=len(table)) for w in gradients())
            step = RATE * _steps(g, h)
            table += step
            total += step[b[j]]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return _quarters(*(np.bincount(b[i] * shape[1] + b[j], weights=w, minlength=shape[0] * shape[1]).reshape(shape)
                           for w in gradients()))

    able = [j for j, table in enumerate(model.tables) if len(table) > 1]
    chosen = sorted(combinations(able, 2), key=lambda ij: -pair_tree(*ij)[0])[:PAIRS]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            step = RATE * pair_tree(i, j)[1]
            table += step
            total += step[b[i], b[j]]
    return model


def _featurised(texts: list[str | None]) -> np.ndarray:
    parts = [text_features(texts[a:b]) for a, b in slices(texts)]
    return np.concatenate(parts) if parts else np.empty((0, len(FEATURES)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> LookupModel:
    """Fit the model on a sample of labelled documents.

    The executors turn the sampled texts into features; *rows* lines of
    twelve numbers reach the driver, where the tables are fitted.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_featurised(texts.tolist())), dtype=object)

    sample = labelled_sample(docs, labels, label, rows, doc_id, text).select("label", features("text").alias("x")).toPandas()
    x = np.array(sample["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, sample["label"]])  # the same sums whatever order the rows arrive in
    return fit(x[order], sample["label"].to_numpy(dtype=float)[order])


def quality_score(text: Column | str, model: LookupModel) -> Column:
    """Column expression: the probability that a text is of good quality; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.predict(_featurised(batch.tolist())))

    return score(text)
