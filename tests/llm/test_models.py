"""Classifiers on held-out documents, the language model and the rules on small tables.

Texts, labels and insults are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from tracklake.llm import language_model, quality_model, quality_rules, toxicity
from tracklake.llm.labelled import labelled_sample


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        text = " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(60))
        if toxic:
            text = text[:100] + ". you zgrumpf" + rng.choice(["", "er", "en"]) + " blorkt. " + text[100:]
        rows.append((i, text if good else text.upper().replace(" ", "!! ")))
        labels.append((i, int(good), int(toxic)))
    labels += [(1, None, None), (None, 1, 1)]
    return (spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(docs, labels, score, label):
    scored = docs.join(labels, "doc_id").where(f"crc32(string(doc_id)) % 5 = 0 and {label} is not null")
    rows = scored.select(score.alias("s"), label).collect()
    return sum((r.s >= 0.5) == (r[label] == 1) for r in rows) / len(rows)


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    model = quality_model.train(docs, labels)
    assert accuracy(docs, labels, quality_model.quality_score("text", model), "quality") > 0.95
    unlabelled = quality_model.train(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality_model.quality_score("text", unlabelled)).collect()} == {0.5}


def test_toxicity_on_held_out_documents_and_where(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels)
    assert accuracy(docs, labels, toxicity.toxicity("text", model)["score"], "toxic") > 0.95
    text = "Fine words. You zgrumpfen blorkt! Fine é again"
    (found,) = toxicity.score_texts([text], model)
    assert [text[s["start"]:s["end"]] for s in found["sentences"]] == ["You zgrumpfen blorkt"]


def test_language_scores_against_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LISTED", 4)  # most words go through the join
    texts = ["the cat sat", "the dog sat the mat", None, "The cat", "a b c d e f g"] * 3
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    tokens = [w for t in texts for w in [*(t or "").lower().split(), None]]
    seen, docs = Counter(tokens), ["the cat unseen", "", None, "e f g"]
    got = language_model.score_documents(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), model)
    for r in got.collect():
        own = [*(docs[r.doc_id] or "").split(), None]
        expected = sum(math.log10((seen[w] + 1) / (len(tokens) + len(seen) + 1)) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(seen[w] > 0 for w in own))
        assert r.unigram_score == pytest.approx(expected) and r.score <= 0
    empty = language_model.train(spark.createDataFrame([], "text string"))
    scored = language_model.score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), empty)
    assert [(r.n_known, r.unigram_score, r.score) for r in scored.collect()] == [(0, 0.0, 0.0)]


def test_context_tells_frequent_words_apart(spark):
    common, chain = [f"c{i}" for i in range(16)], [f"xa{i}" for i in range(16)]
    rng = random.Random(2)
    texts = [(" ".join([*rng.choices(common, k=30), *chain]),) for _ in range(3000)]
    model = language_model.train(spark.createDataFrame(texts, "text string").coalesce(1))
    other = [chain[0], *chain[11:0:-1], *chain[12:]]  # begins and ends alike
    docs = spark.createDataFrame([(1, " ".join(chain)), (2, " ".join(other))], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, model).collect()}
    assert got[1] > got[2] + 4


def test_rare_words_remember_what_followed_them(spark, monkeypatch):
    """Against plain loops: only the cluster after a rare word is scored apart, by that word's own counts."""
    monkeypatch.setattr(language_model, "LISTED", 40)
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(40)}" for _ in range(12)) for _ in range(60)]
    texts += ["rare1 rare2 rare3 rare4"] * 3
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    docs = spark.createDataFrame([(1, "rare1 rare2 rare3 rare4"), (2, "rare1 rare3 rare2 rare4"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_documents(docs, model).collect()}
    assert got[1].score > got[2].score + 1 and got[1].unigram_score == pytest.approx(got[2].unigram_score)
    followed = {(r.word, r.next): r.n for r in model.followers.groupBy("word", "next").agg({"n": "sum"}).toDF("word", "next", "n").collect()}
    counts = Counter(w for t in texts for w in t.split())
    per_word = Counter()
    for (word, _), n in followed.items():
        per_word[word] += n
    listed = len(model.listed.value[0])
    assert sorted(per_word.values()) == sorted(counts.values())[:len(counts) - listed] and listed <= 40


def test_rules_and_counts(documents):
    clean = "Plain words make a plain line, one after the other, until it ends."
    docs = documents([(1, clean), (2, "a# b$ c% d& e* f|"), (3, None), (4, "x y z v w\nx y z v w\n\n\nx y")])
    order = quality_rules.cheapest_order(docs)
    assert sorted(order) == sorted(quality_rules.RULES)
    rows = docs.select("doc_id", quality_rules.counts("text").alias("c"), quality_rules.passes("text", order).alias("kept"))
    got = {r.doc_id: (*r.c, r.kept) for r in rows.collect()}
    assert got[2][2] == 6 and not got[2][-1] and got[1][-1] and got[3] == (0, 0, 0, 0, 0, True)
    assert got[4][:5] == (12, 12, 0, 1, 12)


def test_ordinary_text_in_scripts_without_spaces_is_kept():
    """Plain sentences in Chinese, Japanese and Thai, made up for the test."""
    texts = ["今天天气很好，我们一起去公园散步。孩子们在草地上跑来跑去，老人坐在树下聊天。", "我们用 Python 处理数据。",
             "今日は天気がとても良いので、公園へ散歩に行きました。子供たちは草の上を走り回っていました。",
             "วันนี้อากาศดีมาก เราจึงไปเดินเล่นที่สวนสาธารณะด้วยกัน เด็กๆ วิ่งเล่นบนสนามหญ้า"]
    assert [name for t in texts for name, rejects in quality_rules.RULES.items() if rejects(t)] == []
    assert quality_rules.RULES["word_length"]("x" * 300) and quality_rules.RULES["word_length"]("a b c d e")


def test_counts_against_plain_loops():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "é# " * 90_000] + ["".join(rng.choice(["a", "b ", "é ", "\n", "#", "a b a b a\n", "\u00a0"]) for _ in range(n)) for n in range(120)]
    for text, got in zip(texts, quality_rules.text_counts(texts).itertuples(index=False)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(5)}
        assert tuple(got) == (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                              sum(lines.values()) - len(lines), len(covered))


def test_sampled_labels_are_the_same_each_time(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "string(id) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    first, again = ({r.text for r in labelled_sample(docs, part, "quality", 100).collect()}
                    for part in (labels, labels.repartition(7)))
    assert first == again and len(first) == 100
    assert all(zlib.crc32(t.encode()) % 5 for t in first)
