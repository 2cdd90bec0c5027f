"""The cheapest edits that give a conversation a valid order of roles.

A valid conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Every turn is kept (K), given another role (R) or
deleted (D), and empty turns may be inserted anywhere (I); the initials of the
edits in order are the audit.  Of equally cheap audits, the least by character
codes wins.

The search goes over the turns with one best audit for each state, the role at
the end of what was written so far.  Audits share their beginnings: each is a
node that points to the one before it, to ancestors at distances that double,
and holds a rolling hash of its characters.  Two audits are compared at their
first difference, which the hashes find by lifting both nodes.  Any state has
one role that can follow a non-system turn, so no audit of one state is a mere
beginning of another that costs the same, and the better one stays better
whatever follows.
"""

from __future__ import annotations

from collections.abc import Iterable

#: Nothing written yet, or the role at the end: system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
#: The role that a user or assistant turn must have in each state.
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
RECAST, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns that may stay, stay though they are cut off, or have to go.
SOUND, TRUNCATED, USELESS = 0, 1, 2

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Audits:
    """A tree of audits; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [()]

    def add(self, node: int, letter: str) -> int:
        """The audit of *node* with one more letter."""
        up, at, k = [node], node, 0
        while k < len(self.up[at]):
            at = self.up[at][k]
            up.append(at)
            k += 1
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * _BASE + ord(letter)) % _PRIME)
        self.up.append(up)
        return len(self.up) - 1

    def _lifted(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            steps = self.depth[node] - depth
            node = self.up[node][steps.bit_length() - 1]
        return node

    def less(self, x: int, y: int) -> bool:
        """Is the audit of *x* smaller than that of *y*?"""
        depth = min(self.depth[x], self.depth[y])
        a, b = self._lifted(x, depth), self._lifted(y, depth)
        if self.hash[a] != self.hash[b]:
            for k in reversed(range(len(self.up[a]))):
                if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                    a, b = self.up[a][k], self.up[b][k]
        # The hashes say that all letters before these are equal.  Nodes that are the same prove it.
        first, p, q = (a, b), a, b
        while p != q:
            if self.letter[p] != self.letter[q]:
                first = p, q
            p, q = self.up[p][0], self.up[q][0]
        a, b = first
        return self.letter[a] < self.letter[b] if self.letter[a] != self.letter[b] else self.depth[x] < self.depth[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


Best = dict[str, tuple[int, int]]


def _offer(best: Best, audits: Audits, state: str, cost: int, node: int, letter: str) -> None:
    """Let *node* and one more letter compete for *state*."""
    if state in best:
        if best[state][0] < cost:
            return
        new = audits.add(node, letter)
        if best[state][0] > cost or audits.less(new, best[state][1]):
            best[state] = cost, new
    else:
        best[state] = cost, audits.add(node, letter)


def _insert(best: Best, audits: Audits) -> Best:
    """Also consider empty turns after what was written; more than a pair of them never pays."""
    for state in (NOTHING, SYSTEM, ASSISTANT, USER):
        if state in best:
            _offer(best, audits, FOLLOWS[state], best[state][0] + INSERT, best[state][1], "I")
    return best


def _search(turns: Iterable[tuple[str, int]], best: Best, audits: Audits) -> Best:
    for initial, fault in turns:
        after: Best = {}
        for state, (cost, node) in best.items():
            _offer(after, audits, state, cost + DELETE, node, "D")
            if fault == USELESS:
                continue
            cost += CUT_OFF if fault == TRUNCATED else 0
            follows = FOLLOWS[state]
            _offer(after, audits, follows, cost + RECAST, node, "R")
            if initial == follows or (state == NOTHING and initial == SYSTEM):
                _offer(after, audits, initial, cost, node, "K")
        best = _insert(after, audits)
    return best


def opening() -> dict[str, tuple[int, str]]:
    """What can be written before the first turn: the cost and audit for each state."""
    audits = Audits()
    return {s: (cost, audits.text(n)) for s, (cost, n) in _insert({NOTHING: (0, 0)}, audits).items()}


def best_edits(turns: list[tuple[str, int]]) -> tuple[int, str, str]:
    """(cost, audit, end state) of a whole conversation of (role's initial, fault) turns."""
    audits = Audits()
    best = _search(turns, _insert({NOTHING: (0, 0)}, audits), audits)
    done = [(s, *best[s]) for s in (NOTHING, ASSISTANT) if s in best]
    state, cost, node = done[0]
    for other, c, n in done[1:]:
        if c < cost or (c == cost and audits.less(n, node)):
            state, cost, node = other, c, n
    return cost, audits.text(node), state


def part_edits(turns: list[tuple[str, int]]) -> list[tuple[str, str, int, str]]:
    """(start, end, cost, audit) of a part of a conversation for all states before and after it."""
    out = []
    for start in STATES:
        audits = Audits()
        best = _search(turns, {start: (0, 0)}, audits)
        out += [(start, end, cost, audits.text(node)) for end, (cost, node) in best.items()]
    return out


def joined_edits(parts: list[list[tuple[str, str, int, str]]]) -> tuple[int, list[tuple[str, str, str]]]:
    """The cost of a conversation and the (start, end, audit) of each part, from the parts' :func:`part_edits`.

    Chains of parts share their beginnings, so a tie is decided by the parts since two chains parted.
    """
    def less(x: tuple, y: tuple) -> bool:
        tails: tuple[list[str], list[str]] = ([], [])
        while x is not y and x and y:
            tails[0].append(x[3])
            tails[1].append(y[3])
            x, y = x[0], y[0]
        return "".join(reversed(tails[0])) < "".join(reversed(tails[1]))

    # A chain is (chain before, start, end, audit of the last part).
    best = {s: (cost, (None, NOTHING, s, audit)) for s, (cost, audit) in opening().items()}
    for part in parts:
        after: dict[str, tuple[int, tuple]] = {}
        for start, end, cost, audit in part:
            if start in best:
                total, chain = best[start][0] + cost, (best[start][1], start, end, audit)
                if end not in after or (total < after[end][0] or (total == after[end][0] and less(chain, after[end][1]))):
                    after[end] = total, chain
        best = after
    done = [best[s] for s in (NOTHING, ASSISTANT) if s in best]
    cost, chain = done[0]
    for c, other in done[1:]:
        if c < cost or (c == cost and less(other, chain)):
            cost, chain = c, other
    steps = []
    while chain is not None:
        steps.append(chain[1:])
        chain = chain[0]
    (_, _, before), (_, end, first), *others = reversed(steps)
    return cost, [(NOTHING, end, before + first), *others]


def written_turns(start: str, end: str, audit: str) -> list[list[tuple[bool, str | None]]]:
    """What an audit writes at each turn: (is it the turn itself?, its new role or None for its own)."""
    written = sum(letter != "D" for letter in audit)
    # Only a system turn at the beginning makes the number of turns differ from what the end state asks for.
    system = start == NOTHING and (end == SYSTEM or (written % 2 == 0) == (end == USER)) and written > 0
    state, out, before = start, [], []
    for letter in audit:
        if letter == "D":
            out.append(before)
            before = []
            continue
        own = letter != "I"
        state = SYSTEM if system and state == NOTHING else FOLLOWS[state]
        turn = (own, None if letter == "K" else ROLES[state])
        if own:
            out.append([*before, turn])
            before = []
        elif out:
            out[-1].append(turn)
        else:
            before.append(turn)
    return out
