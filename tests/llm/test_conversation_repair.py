"""Repairs against all possible edits; conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tracklake.llm import conversation_repair, edit_audits
from tracklake.llm.conversation_repair import repair_conversations, transcript_digests
from tracklake.llm.edit_audits import best_edits, joined_edits, part_edits, written_turns

SCHEMA = "conv_id long, turn int, role string, text string, at string, whole int"
VALID = re.compile(r"(s?(ua)+)?\Z")


def all_edits(turns: list[tuple[str, int]], inserts: int = 3) -> tuple[int, str, str]:
    """The least (cost, audit, roles) among all edits with a few inserted turns."""
    found = []

    def go(i: int, roles: str, cost: int, audit: str, left: int) -> None:
        if found and cost > found[0][0]:
            return
        if i == len(turns) and VALID.match(roles):
            found[:] = [min(found + [(cost, audit, roles)])]
        if left:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", left - 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 4, audit + "D", left)
            if fault != 2:
                cost += 3 * fault
                go(i + 1, roles + (initial or "?"), cost, audit + "K", left)
                for role in "ua":
                    go(i + 1, roles + role, cost + 3, audit + "R", left)

    go(0, "", 0, "", inserts)
    return found[0]


@pytest.mark.parametrize("prime", [edit_audits._PRIME, 3])
def test_cheapest_edits_also_in_parts_and_with_colliding_hashes(monkeypatch, prime):
    monkeypatch.setattr(edit_audits, "_PRIME", prime)
    rng = random.Random(prime)
    for _ in range(400):
        turns = [(rng.choice("suauax"), rng.choice([0, 0, 0, 1, 2])) for _ in range(rng.randrange(6))]
        cost, audit, roles = all_edits(turns)
        assert best_edits(turns)[:2] == (cost, audit)
        if turns:
            cut = rng.randrange(len(turns))
            parts = [p for p in (turns[:cut], turns[cut:]) if p]
            total, slices = joined_edits([part_edits(p) for p in parts])
            assert (total, "".join(s[2] for s in slices)) == (cost, audit)
            written = [turn for s in slices for turn in written_turns(*s)]
            assert "".join(role[0] if role else turns[i][0] for i, new in enumerate(written) for _, role in new) == roles


def repaired(rows: list[tuple]) -> dict:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of each conversation, by plain loops."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        seen, faults = set(), []
        for _, role, text in turns:
            last = text.strip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
            seen.add((role, text))
        numbers = [t[0] for t in turns if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, end = best_edits([(t[1][:1], {"": 0, "truncated": 1}.get(f, 2)) for t, f in zip(turns, faults)])
        lines = [f"{role or t[1]}:{t[2] if own else ''}" for t, new in zip(turns, written_turns("", end, audit)) for own, role in new]
        out[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("piece", [3, 1024])
def test_conversations_are_repaired_whole_wherever_they_are_cut(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rng = random.Random(piece)
    texts = ["Yes.", "No!", "Why?  \n", "and then", "", " \t", None, "Über.\u0085", "long " * 30_000 + "."]
    rows = [(c, rng.choice([t, t, None, 3]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
            for c in [None, *range(12)] for t in range(rng.choice([1, 2, 9, 14]))]
    rows += [(50, 0, "user", "Same."), *[(50, i, "assistant", "Same.") for i in range(1, 20)], (51, 0, None, None)]
    findings, turns = repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    digests = {r.conv_id: r.digest for r in transcript_digests(turns).collect()}
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                       digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in findings.collect()}
    assert got == repaired(rows)


def test_no_turns_give_no_conversations(spark):
    findings, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert findings.count() == turns.count() == transcript_digests(turns).count() == 0
