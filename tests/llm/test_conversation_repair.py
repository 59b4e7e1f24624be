"""Conversation repair against trying every edit, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pytest

from wayfarer.llm import conversation_repair as repair

FOLLOWS = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def _best(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The least cost, audit and repaired lines of ``(role, text, fault)`` turns, by trying everything."""
    @lru_cache(maxsize=None)
    def rest(at: int, before: str, inserts: int) -> tuple[int, str, tuple[str, ...]]:
        options = [(0, "", ())] if at == len(turns) and before in ("", "a") else []
        wanted = FOLLOWS[before]

        def then(cost, initial, line, place, kind, more=2):
            c, a, lines = rest(place, kind, more)
            options.append((cost + c, initial + a, (*line, *lines)))

        if inserts:
            then(3, "I", [f"{wanted}:"], at, wanted[0], inserts - 1)
        if at < len(turns):
            role, text, fault = turns[at]
            then(4, "D", [], at + 1, before)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role[:1] == wanted[0] or before == "" and role[:1] == "s":
                    then(more, "K", [f"{role}:{text}"], at + 1, role[0])
                then(more + 3, "R", [f"{wanted}:{text}"], at + 1, wanted[0])
        return min(options, default=(10 ** 6, "", ()))

    return rest(0, "", 2)


def _expected(rows: list[tuple]) -> tuple:
    """The summary of one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = re.sub(r"[ \t-\r]+\Z", "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    cost, audit, lines = _best(turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations() -> dict:
    pick = np.random.default_rng(4)
    texts = ["Yes.", "No!", "Why?  ", "and then", "", " \n", None, "é.", "ok.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    found = {i: [(None if pick.random() < 0.1 else int(pick.integers(0, 9)), roles[pick.integers(len(roles))],
                  texts[pick.integers(len(texts))] if pick.random() < 0.4 else f"Turn {j}.") for j in range(pick.integers(1, 9))]
             for i in range(120)}
    return found | {None: [(0, "user", "Hi."), (1, "assistant", "Hi!")]}


def test_against_trying_every_edit(spark, conversations):
    rows = [(i, *row, 0, "x") for i, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number int, audit string")
    listed = spark.createDataFrame([(i,) for i in [*conversations, -1]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.summarize_repairs(turns, listed).collect()}
    assert found.pop(-1) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {i: _expected(turns) for i, turns in conversations.items()}


def test_long_conversations_are_repaired_in_windows(monkeypatch):
    codes = [np.random.default_rng(i).choice([0, 1, 2, 2, 3, 3, 4, 6, 10, 11], n) for i, n in enumerate([0, 1, 700, 3, 250])]
    whole = repair.audits(codes)
    monkeypatch.setattr(repair, "WINDOW", 16)
    assert repair.audits(codes) == whole
    assert all(len(audit.replace("I", "")) == len(c) for (audit, _), c in zip(whole, codes, strict=True))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.summarize_repairs(none).count() == 0
