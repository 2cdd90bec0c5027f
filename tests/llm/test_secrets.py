"""The secret scan against plain patterns over whole texts.  All secrets are made up for the tests."""

from __future__ import annotations

import random
import re

from tracklake.llm import secrets

PATTERNS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
}


def test_common_kinds_equal_plain_search():
    rng = random.Random(1)
    parts = ["password", "PassWd", "secret", "ToKen", "api_key", " ", ":", "=", '"', "é", "ſ", "K", "\n", "AKIA",
             "AKIAAB12", "abcdef0123456789", "ABCDEFGH1234", "x", "-", "0123456789abcdef0", "z "]
    for _ in range(300):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(4)] + [None, ""]
        for text, found in zip(texts, secrets.find_secrets(texts)):
            expected = [(k, m.start(), m.end()) for k, (p, group, least) in PATTERNS.items()
                        for m in re.finditer(p, text or "", re.ASCII) if len(m[group]) >= least]
            expected.sort(key=lambda x: (x[1], secrets.KINDS.index(x[0])))
            assert [x for x in found if x[0] in PATTERNS] == expected


def test_checksums_and_redaction(documents):
    body = b"Z" * 30
    token = "ghp_" + (body + secrets.base62_crc32(body)).decode()
    assert secrets.find_secrets(["é " + token, "ghp_" + "Z" * 36]) == [[("checked", 2, 42)], []]
    docs = documents([(1, f"é {token}."), (2, "clean"), (3, None)])
    assert [r.text for r in secrets.redact_secrets(docs).orderBy("doc_id").collect()] == ["é [checked].", "clean", None]


def test_private_keys_are_hidden_with_their_body():
    lines = ["MIIB" + "aB3/" * 15, "x+Y9" * 16, "Zk9w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole, cut = "\n".join([begin, *lines, end]), "\n".join([begin, *lines])
    locked = "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", "", *lines])
    texts = [f"é {whole}\nafter", cut, "word", f"{cut}\nplain words follow", whole.replace("\n", "\\n"), locked,
             f"{begin} starts a key", f"{cut}\n{whole}"]
    got = [secrets.redacted(t, s) for t, s in zip(texts, secrets.find_secrets(texts))]
    key = "[private_key]"
    assert got == [f"é {key}\nafter", key, "word", f"{key}\nplain words follow", key, key, f"{key} starts a key", f"{key}\n{key}"]
