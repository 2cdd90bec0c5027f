"""Language-model scores from a hashed maximum-entropy model.

The probability of a token given those before it is factored through word
classes.  The class comes from a softmax whose log-linear weights belong to
hashed features of the history: the words one, two and three places back
(the latter two skip what lies between) and the two last classes.  A class is
split into clusters of words by their hashes.  Within a cluster only the word
itself counts, for which the maximum-entropy solution is its relative
frequency, with one added to each count.

The hashed features are enough for frequent words, but rarer ones would share
their weights with too many others.  Each of those keeps counts of its own of
the clusters that followed it, in a table that grows with the corpus.  They
are mixed with the softmax, which weighs as much as ``PRIOR`` occurrences.

The most frequent words are classes of their own.  The others are classed by
how they begin, in alphabetical ranges of about equal weight, so that a word
never seen in training has a class as well.

Word counts cover all training texts.  Weights are learned in rounds, each on
its share of these texts: every task follows the gradient over its own
texts, and the tasks' weights are averaged by how often they met a feature.
The counts of the most frequent words are broadcast, up to a fixed number.
The other words of the texts are brought together with their counts, and those
of their followers, by a shuffle on the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.text import Texts, mix, slices
from tracklake.sources import lake

#: Words that are classes of their own, classes of beginnings, and the end of a text.
FREQUENT, SPELLED, CLASSES = 32, 31, 64
END = CLASSES - 1
#: Rows of weights, shared by the hashed features.
BUCKETS = 1 << 13
#: Clusters of words in each class of beginnings.
CLUSTERS = 1 << 8
#: Words whose counts are broadcast, at most (16 bytes each); each other word has counts of its followers.
LISTED = 1 << 16
#: Occurrences of a word that the softmax weighs as much as.
PRIOR = 10.0
#: Distinct words that a counting task holds before it passes them on.
HELD = 1 << 21
ROUNDS, BATCH, RATE = 3, 4096, 0.5
#: Weights are averaged in blocks of rows, first within groups of tasks.
BLOCKS, TASKS = 64, 32

RESULT = ("struct<n_tokens:long,n_listed:long,log_counts:double,log_classes:double,"
          "rest:array<long>,next:array<short>,expected:array<float>>")
_START_HASH, _END_HASH = np.uint64(1), np.uint64(2)
#: Odd factors that deal each kind of feature over the rows in its own way; the weights' bound keeps exponentials finite.
_FACTORS = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
_BOUND = 15.0


def _beginnings(t: Texts) -> np.ndarray:
    """The first two bytes of each word as a number in alphabetical order (the second is white space for short words)."""
    return t.data[t.start].astype(np.int32) * 256 + t.data[t.start + 1]


@dataclass
class WordClasses:
    """Frequent words as sorted hashes with their classes, and the first beginnings of the spelled classes."""

    frequent: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray

    def of(self, t: Texts) -> np.ndarray:
        out = FREQUENT - 1 + np.searchsorted(self.bounds, _beginnings(t), side="right")
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, t.hashes), len(self.frequent) - 1)
            out = np.where(self.frequent[at] == t.hashes, self.classes[at], out)
        return out


def _kinds(t: Texts, classes: WordClasses) -> np.ndarray:
    """The class of each token; every text ends with an end token."""
    out = np.full(len(t.start) + len(t), END, dtype=np.int64)
    out[np.arange(len(t.start)) + t.row] = classes.of(t)
    return out


def _clusters(t: Texts, kind: np.ndarray) -> np.ndarray:
    """The cluster of each token; frequent words and the end of a text are the only ones of their class."""
    out = kind * CLUSTERS
    words = np.arange(len(t.start)) + t.row
    own = (t.hashes >> np.uint64(40)).astype(np.int64) % CLUSTERS
    out[words] += np.where((kind[words] >= FREQUENT) & (kind[words] != END), own, 0)
    return out


def _in(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is in the ordered *words*, and whether it is there at all."""
    if not len(words):
        return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return at, words[at] == hashes


def _sequences(t: Texts, classes: WordClasses) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each token, its features (one row for each kind) and its text."""
    n = len(t.start) + len(t)
    words = np.arange(len(t.start)) + t.row
    text = np.repeat(np.arange(len(t)), t.n_words + 1)
    place = np.arange(n) - (t.first + np.arange(len(t)))[text]
    kind = _kinds(t, classes)
    hashes = np.full(n, _END_HASH)
    hashes[words] = t.hashes

    def back(values: np.ndarray, steps: int, start) -> np.ndarray:
        out = np.full(n, start, dtype=values.dtype)
        out[steps:] = np.where(place[steps:] >= steps, values[:n - steps], start)
        return out

    history = [back(hashes, s, _START_HASH) for s in (1, 2, 3)]
    history.append(mix((back(kind, 1, CLASSES) * (CLASSES + 1) + back(kind, 2, CLASSES)).astype(np.uint64)))
    shift = np.uint64(64 - (BUCKETS - 1).bit_length())
    return kind, np.array([(h * f) >> shift for h, f in zip(history, _FACTORS)], dtype=np.int16), text


def _logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    out = weights[features[0]]
    for f in features[1:]:
        out += weights[f]
    return out


def _follow_gradient(weights: np.ndarray, squares: np.ndarray, kind: np.ndarray, features: np.ndarray) -> None:
    """One step on a batch of tokens; each row of weights has a step size that shrinks with its past slopes."""
    p = np.exp(_logits(weights, features))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(kind)), kind] -= 1
    for f in features:
        order = np.argsort(f, kind="stable")
        ordered = f[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        slope = np.add.reduceat(p[order], first, axis=0)
        rows = ordered[first]
        squares[rows] += np.einsum("ij,ij->i", slope, slope) / CLASSES
        step = (RATE / len(features) / np.sqrt(squares[rows] + 1.0))[:, None]
        weights[rows] = np.clip(weights[rows] - step * slope, -_BOUND, _BOUND)


def _count_words(texts: DataFrame) -> DataFrame:
    """(word, begins, count) of all words; each task adds up its own before they are shuffled."""
    def merged(held: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(held).groupby("word", as_index=False, sort=False).agg({"begins": "first", "count": "sum"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                t = Texts(texts[a:b])
                word, first, n = np.unique(t.hashes, return_index=True, return_counts=True)
                held.append(pd.DataFrame({"word": word.view(np.int64), "begins": _beginnings(t)[first], "count": n}))
                if sum(map(len, held)) > HELD:
                    held = [merged(held)]
                    if len(held[0]) > HELD // 2:
                        yield held.pop()
        if held:
            yield merged(held)

    return (texts.mapInPandas(count, "word long, begins int, count long")
            .groupBy("word").agg(F.min("begins").alias("begins"), F.sum("count").alias("count")))


def _count_followers(texts: DataFrame, listed: Broadcast, classes: WordClasses) -> DataFrame:
    """(word, next, n): how often each cluster followed each word that isn't listed, in parts to be added up."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                t = Texts(texts[a:b])
                rare = ~_in(listed.value[0], t.hashes)[1]
                after = _clusters(t, _kinds(t, classes))[np.flatnonzero(rare) + t.row[rare] + 1]
                pairs = pd.DataFrame({"word": t.hashes[rare].view(np.int64), "next": after.astype(np.int16)})
                yield pairs.groupby(["word", "next"], sort=False).size().reset_index(name="n")

    return texts.mapInPandas(count, "word long, next short, n long")


def _learn(texts: DataFrame, classes: WordClasses, weights: np.ndarray) -> np.ndarray:
    """Weights after one round over *texts*, averaged over the tasks."""
    sent = texts.sparkSession.sparkContext.broadcast(weights)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = sent.value.copy()
        squares, met = np.zeros(BUCKETS, dtype=np.float32), np.zeros(BUCKETS)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                kind, features, _ = _sequences(Texts(texts[a:b]), classes)
                met += np.bincount(features.ravel(), minlength=BUCKETS)
                for lo in range(0, len(kind), BATCH):
                    _follow_gradient(own, squares, kind[lo:lo + BATCH], features[:, lo:lo + BATCH])
        if met.any():
            yield pd.DataFrame({"tasks": TaskContext.get().partitionId() // TASKS, "block": range(BLOCKS),
                                "weights": [x.tobytes() for x in np.split(own, BLOCKS)],
                                "met": [x.tobytes() for x in np.split(met, BLOCKS)]})

    def average(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((BUCKETS // BLOCKS, CLASSES))
        met = np.zeros(BUCKETS // BLOCKS)
        for w, m in zip(parts["weights"], parts["met"]):
            times = np.frombuffer(m)
            total += np.frombuffer(w, dtype=np.float32).reshape(-1, CLASSES) * times[:, None]
            met += times
        mean = (total / np.maximum(met, 1)[:, None]).astype(np.float32)
        return pd.DataFrame({"tasks": [parts["tasks"].iloc[0]], "block": [parts["block"].iloc[0]],
                             "weights": [mean.tobytes()], "met": [met.tobytes()]})

    schema = "tasks int, block int, weights binary, met binary"
    blocks = (texts.mapInPandas(train, schema).groupBy("tasks", "block").applyInPandas(average, schema)
              .groupBy("block").applyInPandas(average, schema).toArrow().to_pylist())
    out = weights.copy().reshape(BLOCKS, -1, CLASSES)
    for b in blocks:
        seen = np.frombuffer(b["met"]) > 0
        out[b["block"]][seen] = np.frombuffer(b["weights"], dtype=np.float32).reshape(-1, CLASSES)[seen]
    return out.reshape(BUCKETS, CLASSES)


@dataclass
class LanguageModel:
    """What scoring needs; ``followers`` counts what came after the words that aren't listed."""

    tokens: int
    distinct: int
    texts: int
    listed: Broadcast
    followers: DataFrame
    classes: WordClasses
    sizes: np.ndarray
    weights: Broadcast


def train(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of the one column ``text``; NULL counts as an empty text.

    Without any row, every token has probability one.
    """
    spark = texts.sparkSession
    lake.shared_dir(spark)
    words = _count_words(texts).checkpoint()
    n_texts = texts.count()
    top = words.orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    order = np.argsort(top["word"].to_numpy(dtype=np.int64).view(np.uint64))
    frequent = top["word"].to_numpy(dtype=np.int64).view(np.uint64)[order]
    rest = words.where(~F.col("word").isin(top["word"].tolist())) if len(top) else words
    begins = rest.groupBy("begins").agg(F.sum("count").alias("count")).toPandas()
    begins = begins.sort_values("begins")
    before = (begins["count"].cumsum() - begins["count"]).to_numpy(dtype=float)
    group = (before * SPELLED / max(begins["count"].sum(), 1)).astype(int)
    # The first class starts at the lowest beginning of all, so that each beginning has one.
    bounds = np.array([0] + [begins["begins"].to_numpy()[group >= g].min(initial=1 << 16) for g in range(1, SPELLED)])
    classes = WordClasses(frequent, order, bounds)

    # What a cluster's words weigh: their counts with one added to each, and one for all words never seen.
    sizes = np.zeros((CLASSES, CLUSTERS))
    sizes[:len(top), 0], sizes[END, 0] = top["count"] + 1, n_texts + 1
    sizes[FREQUENT:END] = n_texts > 0
    kind = sum(((F.col("begins") >= int(b)).cast("int") for b in bounds), F.lit(FREQUENT - 1))
    own = F.shiftrightunsigned("word", 40) % CLUSTERS
    for c in (rest.groupBy(kind.alias("kind"), own.alias("own")).agg(F.sum(F.col("count") + 1).alias("size"))
              .toPandas().itertuples()):
        sizes[c.kind, c.own] += c.size
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()

    # The lowest power of two from which on words fit into the broadcast list.
    level = F.floor(F.log2("count")).cast("int")
    levels = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toPandas()
    fits = levels["level"][levels["count"].cumsum() <= LISTED]
    least = 1 << int(fits.min()) if len(fits) else 1 << 62
    listed = words.where(F.col("count") >= least).select("word", "count").toArrow()
    word, counts = (listed[c].to_numpy() for c in ("word", "count"))
    by_word = np.argsort(word.view(np.uint64))
    send = spark.sparkContext.broadcast
    known = send((word.view(np.uint64)[by_word], np.log10(counts[by_word] + 1.0)))

    weights = np.zeros((BUCKETS, CLASSES), dtype=np.float32)
    part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    for i in range(ROUNDS if n_texts else 0):
        weights = _learn(texts.where(part == i), classes, weights)
    return LanguageModel(
        totals[0] + n_texts, totals[1] + (n_texts > 0), n_texts, known,
        _count_followers(texts, known, classes), classes, sizes, send(weights))


def _scores(text: Column, model: LanguageModel) -> Column:
    listed, weights, classes = model.listed, model.weights, model.classes
    of_class, of_cluster = (np.log10(np.maximum(x, 1)) for x in (model.sizes.sum(axis=1), model.sizes.ravel()))
    trained, end = model.texts > 0, float(np.log10(model.texts + 1))

    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, log_counts = listed.value
        for batch in batches:
            texts = batch.tolist()
            for a, b in slices(texts):
                t = Texts(texts[a:b])
                kind, features, text = _sequences(t, classes)
                log_class = np.zeros(len(kind))
                for lo in range(0, len(kind) if trained else 0, BATCH):
                    z, k = _logits(weights.value, features[:, lo:lo + BATCH]), kind[lo:lo + BATCH]
                    log_class[lo:lo + BATCH] = (z[np.arange(len(k)), k] - np.log(np.exp(z).sum(axis=1))) / np.log(10)
                log_class -= of_class[kind]
                at, known = _in(words, t.hashes)
                # After a word that isn't listed, the token's cluster is left to be weighed with that word's followers.
                after = np.flatnonzero(~known) + t.row[~known] + 1
                cluster = _clusters(t, kind)[after]
                expected = log_class[after] + of_cluster[cluster]
                log_class[after] = -of_cluster[cluster]
                ends = np.cumsum(np.bincount(t.row[~known], minlength=len(t)))[:-1]
                rest = {"rest": t.hashes[~known].view(np.int64), "next": cluster.astype(np.int16),
                        "expected": expected.astype(np.float32)}
                yield pd.DataFrame({
                    "n_tokens": t.n_words + 1,
                    "n_listed": np.bincount(t.row[known], minlength=len(t)) + int(trained),
                    "log_counts": np.bincount(t.row[known], log_counts[at[known]] if len(words) else None, len(t)) + end,
                    "log_classes": np.bincount(text, log_class, len(t)),
                    **{name: pd.Series(np.split(values, ends), dtype=object) for name, values in rest.items()}})

    return score(text)


def score_documents(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns *keep* with ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` of each row.

    Scores are log10 probabilities of the whole text with its end token:
    ``score`` by the model, ``unigram_score`` by the smoothed counts alone.
    ``n_known`` are the tokens seen in training.  NULL counts as empty.
    """
    rows = (docs.select(*keep, F.monotonically_increasing_id().alias("_row"), _scores(F.col(text), model).alias("_s"))
            .select(*keep, "_row", "_s.*").checkpoint())
    asked = (rows.select("_row", F.explode(F.arrays_zip("rest", "next", "expected")).alias("r"))
             .select("_row", F.col("r.rest").alias("word"), "r.next", "r.expected"))
    # Texts and counts meet in one shuffle on the word; words that are frequent in training are listed and not among them.
    met = (asked.unionByName(model.followers, allowMissingColumns=True).repartition("word")
           .withColumn("pair", F.coalesce(F.sum("n").over(Window.partitionBy("word", "next")), F.lit(0)))
           .withColumn("count", F.coalesce(F.sum("n").over(Window.partitionBy("word")), F.lit(0)))
           .where(F.col("_row").isNotNull()))
    mixed = F.log10((F.col("pair") + PRIOR * F.pow(F.lit(10.0), "expected")) / (F.col("count") + PRIOR))
    rest = met.groupBy("_row").agg(F.count_if(F.col("count") > 0).alias("_n"), F.sum(F.log10(F.col("count") + 1)).alias("_log"),
                                   F.sum(mixed).alias("_mixed"))
    log_counts = F.col("log_counts") + F.coalesce("_log", F.lit(0.0))
    log_classes = F.col("log_classes") + F.coalesce("_mixed", F.lit(0.0))
    size = float(np.log10(model.tokens + model.distinct + 1))
    return rows.join(rest, "_row", "left").select(
        *keep, "n_tokens", (F.col("n_listed") + F.coalesce("_n", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * size).alias("unigram_score"), (log_counts + log_classes).alias("score"))
