"""Chunked encoding against encoding the whole text, and the way back."""

from __future__ import annotations

import os
import random

from tracklake.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_chunks_give_the_ids_of_the_whole_text(spark, documents, monkeypatch):
    rng = random.Random(2)
    signs = ["word", "Été", " ", "  ", "\n\n", "'s", "12", "...", "日本", "😀", "<|endoftext|>"]
    rows = [(i, "".join(rng.choice(signs) for _ in range(n))) for i, n in enumerate([0, 3, 90, 9000, 20000])]
    rows += [(7, None), (8, "a" * 30000), (9, " " * 12000 + "x"), rows[3]]  # an endless word shares no boundary
    vocabulary = bpe.load_vocabulary(spark, FILE)
    whole = bpe._encoding(vocabulary.value, bpe.SPLIT)
    got = bpe.encode_documents(documents(rows), vocabulary, chunk=5000).collect()
    expected = sorted((i, whole.encode_ordinary(t or "")) for i, t in rows)
    assert sorted((r.doc_id, r.ids) for r in got) == expected
    assert sorted((r.doc_id, bytes(r.decoded)) for r in got) == sorted((i, (t or "").encode()) for i, t in rows)
