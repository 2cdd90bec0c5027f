"""Toxicity from document labels, down to the sentence: multiple-instance learning.

Labels say whether a document is toxic, not where.  Every sentence has a
probability of being offensive (logistic in the words it holds), and the
document is toxic unless none of its sentences is: one minus the product of
the sentences' complements (noisy-or).  Training follows the gradient of the
document labels through that product, so that blame gathers on the sentences
that explain them, which also locates the offending ones.

Only words, and beginnings of words, that stand out in toxic documents are
features; a beginning stands for the inflected forms of a stem.  All
sentences without any share one background cause, so length alone adds
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.labelled import labelled_sample
from tracklake.llm.text import ALPHANUMERIC, Texts, hash_spans, slices
from tracklake.sources import lake

#: Labelled documents to fit on, and words that the model knows, at most.
TRAINING_ROWS, VOCABULARY = 20_000, 2_000
#: Bytes of the beginnings that are features beside whole words.
STEMS = (4, 5, 6)
#: Log-likelihood ratio from which a feature stands out (chance alone: less than one in 100,000).
LEAST_RATIO = 20.0
STEPS, RATE, RIDGE = 400, 0.1, 0.02

RESULT = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"
_BREAK = np.isin(np.arange(256), list(b".!?\n"))


def _features(t: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of words and hashes: first the words themselves, then the beginnings of the longer ones."""
    yield np.arange(len(t.start)), t.hashes
    for size in STEMS:
        long = np.flatnonzero(t.end - t.start > size)
        yield long, hash_spans(t.data, t.start[long], t.end[long], size)


def _sentences(t: Texts) -> np.ndarray:
    """The number of each word's sentence; they end at full stops, marks and line ends."""
    return np.cumsum(_BREAK[t.data], dtype=np.int64)[t.start]


@dataclass
class ToxicityModel:
    """Known features as sorted hashes, their weights, the bias of a sentence and the background cause."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    background: float

    def known(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words of *t* with features that the model knows, and the places of these in its list."""
        words, entries = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(self.words):
            for word, feature in _features(t):
                at = np.minimum(np.searchsorted(self.words, feature), len(self.words) - 1)
                found = np.flatnonzero(self.words[at] == feature)
                words.append(word[found])
                entries.append(at[found])
        return np.concatenate(words), np.concatenate(entries)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(texts: list[str | None], model: ToxicityModel, offending: float = 0.5) -> list[dict]:
    """The score of each text and its sentences that score at least *offending*, with their character spans."""
    t = Texts(texts, ALPHANUMERIC)
    clean = np.full(len(t), 1 - model.background)
    spans: list[list[dict]] = [[] for _ in range(len(t))]
    word, entry = model.known(t)
    if len(word):
        sentence = _sentences(t)
        pairs = np.unique(np.column_stack([sentence[word], entry]), axis=0)
        number, first = np.unique(pairs[:, 0], return_index=True)
        p = _logistic(model.bias + np.add.reduceat(model.weights[pairs[:, 1]], first))
        begin, end = np.searchsorted(sentence, number), np.searchsorted(sentence, number, side="right") - 1
        np.multiply.at(clean, t.row[begin], 1 - p)
        for i in np.flatnonzero(p >= offending).tolist():
            r = int(t.row[begin[i]])
            at, a, b = int(t.row_start[r]), int(t.start[begin[i]]), int(t.end[end[i]])
            start = len(t.raw[at:a].decode("utf-8"))
            spans[r].append({"start": start, "end": start + len(t.raw[a:b].decode("utf-8")), "score": float(p[i])})
    return [{"score": s, "sentences": x} for s, x in zip((1 - clean).tolist(), spans)]


def fit(bags: list[tuple[float, list[list[int]]]], words: np.ndarray) -> ToxicityModel:
    """Follow the gradient of the labels' likelihood; *bags*: label and, by sentence, the known words of each document."""
    y = np.array([label for label, _ in bags], dtype=float)
    doc = np.array([d for d, (_, s) in enumerate(bags) for _ in s], dtype=np.int64)
    size = [len(w) for _, s in bags for w in s]
    entry = np.array([w for _, s in bags for ws in s for w in ws], dtype=np.int64)
    sentence = np.repeat(np.arange(len(size)), size)
    weights = np.zeros(len(words) + 2)  # the last two: bias, background
    weights[:-2], weights[-2], weights[-1] = 1.0, -2.0, -3.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p = _logistic(weights[-2] + np.bincount(sentence, weights[entry], minlength=len(size)))
        quiet = np.log1p(-np.minimum(p, 1 - 1e-9))
        leak = float(_logistic(weights[-1:])[0])
        none = np.exp(np.bincount(doc, quiet, minlength=len(y)) + np.log1p(-leak))
        blame = np.where(y > 0, none / np.maximum(1 - none, 1e-9), -1.0)  # of a cause, times its probability
        by_sentence = blame[doc] * p
        slope = np.append(np.bincount(entry, by_sentence[sentence], minlength=len(words)),
                          [by_sentence.sum(), blame.sum() * leak]) / len(y)
        slope[:-2] -= RIDGE * weights[:-2] / len(y)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(words, weights[:-2], float(weights[-2]), float(_logistic(weights[-1:])[0]))


def _standing_out(sample: DataFrame, n: int, toxic: int) -> np.ndarray:
    """Sorted hashes of the features that stand out in toxic documents, counted once for each document."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, label = batch["text"].tolist(), batch["label"].to_numpy()
            for a, b in slices(texts):
                t = Texts(texts[a:b], ALPHANUMERIC)
                for at, feature in _features(t):
                    new = ~t.seen_before(at, feature)[0]
                    word, place = np.unique(feature[new], return_inverse=True)
                    of_toxic = np.bincount(place, weights=label[a:b][t.row[at[new]]], minlength=len(word))
                    yield pd.DataFrame({"word": word.view(np.int64), "docs": np.bincount(place, minlength=len(word)),
                                        "toxic": of_toxic.astype(np.int64)})

    def surprise(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    share, other = toxic / n, F.col("docs") - F.col("toxic")
    ratio = 2 * (surprise(F.col("toxic"), F.col("docs") * share) + surprise(other, F.col("docs") * (1 - share)))
    words = (sample.mapInPandas(count, "word long, docs long, toxic long").groupBy("word")
             .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") > F.col("docs") * share) & (ratio >= LEAST_RATIO))
             .orderBy(ratio.desc(), "word").limit(VOCABULARY).select("word").toPandas()["word"])
    return np.sort(words.to_numpy(dtype=np.int64).view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on a sample of labelled documents.

    The driver receives at most *rows* short lists of known words.  Without
    documents of both labels, every text scores the share of toxic ones
    (zero without labels).
    """
    lake.shared_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows, doc_id, text).checkpoint()
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0, toxic / max(n, 1))
    words = _standing_out(sample, n, toxic)
    unfitted = ToxicityModel(words, np.zeros(len(words)), 0.0, 0.0)

    @F.pandas_udf("array<array<int>>")
    def bags(batch: pd.Series) -> pd.Series:
        texts, out = batch.tolist(), []
        for a, b in slices(texts):
            t = Texts(texts[a:b], ALPHANUMERIC)
            own: list[dict[int, set[int]]] = [{} for _ in range(len(t))]
            word, entry = unfitted.known(t)
            for r, s, e in zip(t.row[word].tolist(), _sentences(t)[word].tolist(), entry.tolist()):
                own[r].setdefault(s, set()).add(e)
            out += [[sorted(w) for w in x.values()] for x in own]
        return pd.Series(out, dtype=object)

    found = sample.select("label", bags("text").alias("bags")).toPandas()
    return fit([(y, [list(w) for w in s]) for y, s in zip(found["label"], found["bags"])], words)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Column expression: score of a text and its offending sentences; NULL and empty texts have the background score."""
    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.DataFrame([x for a, b in slices(texts) for x in score_texts(texts[a:b], model)],
                               columns=["score", "sentences"])

    return score(text)
