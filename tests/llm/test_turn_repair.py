"""Conversation repair against plain Python over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from courtline.llm import turn_repair

SPACE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """Cost, audit, faults and repaired lines of (turn, role, text) rows, by recursion over all edits."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns, seen = [], set()
    for _, _, role, text in rows:
        fault = "blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else None
        turns.append((role, text, fault or (None if text.rstrip(SPACE)[-1] in ".!?" else "truncated")))
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, made):
        """``made`` holds the last role initial, and whether anything stands before it."""
        role = {"": "u", "s": "u", "u": "a", "a": "u"}[made]
        found = [(0, "", ())] if i == len(turns) and made in ("", "a") else []
        if i < len(turns):
            old, text, fault = turns[i]
            cost, audit, lines = best(i + 1, made)
            found.append((cost + 4, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                if old[:1] == role or (old[:1] == "s" and not made):
                    cost, audit, lines = best(i + 1, old[:1])
                    found.append((cost + extra, "K" + audit, (f"{old}:{text}", *lines)))
                cost, audit, lines = best(i + 1, role)
                found.append((cost + 3 + extra, "R" + audit, (f"{'user' if role == 'u' else 'assistant'}:{text}", *lines)))
        return min(found + inserted(i, made, role))

    @lru_cache(maxsize=None)
    def inserted(i, made, role):
        """One or two empty turns first: more are never cheapest."""
        found = []
        for more in (1, 2):
            lines, now = [], made
            for _ in range(more):
                now = {"": "u", "s": "u", "u": "a", "a": "u"}[now]
                lines.append("user:" if now == "u" else "assistant:")
            if i == len(turns):
                if now == "a":
                    found.append((3 * more, "I" * more, tuple(lines)))
                continue
            old, text, fault = turns[i]
            if fault in ("blank", "duplicate"):
                continue
            if old[:1] == {"u": "a", "a": "u"}[now]:
                cost, audit, rest = best(i + 1, old[:1])
                found.append((cost + 3 * more + (3 if fault else 0), "I" * more + "K" + audit, (*lines, f"{old}:{text}", *rest)))
        return found

    cost, audit, lines = best(0, "")
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    return (*faults, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "ok", " \n", "", None, "A?", "B. \n", "x" * 30_000]
    chats = {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice([*texts, f"t{draw.random()}."])) for _ in range(draw.choice([1, 2, 5, 9]))] for c in range(150)}
    chats[500] = [(i, draw.choice(["user", "assistant"]), f"t{i % 170}{draw.choice('.. ')}") for i in range(300)]
    chats[501] = [(None, "user", "same.")] * 100 + [(5, "assistant", "Yes.")]
    return chats


@pytest.mark.parametrize("piece", [3, 256])
def test_cheapest_edits(spark, chats, piece, monkeypatch):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece)
    rows = [(c, *turn, "x") for c, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    summary = turn_repair.repair_summary(turn_repair.repair_script(table))
    found = {r[0]: tuple(r)[1:] for r in summary.collect()}
    for conv, turns in chats.items():
        assert found[conv] == plain_repair(turns), conv


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_summary(turn_repair.repair_script(table)).count() == 0


def test_gaps(spark):
    table = spark.createDataFrame([(1, 2), (1, 2), (1, 5), (1, None), (2, None), (3, 4)], "conv_id long, turn long")
    assert {tuple(r) for r in turn_repair.turn_gaps(table).collect()} == {(1, 2), (2, 0), (3, 0)}
