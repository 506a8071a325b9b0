"""Conversation repair against a plain dynamic program, on short made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from duetto.llm import conversation_repair as repair

SPACE = "\x20\t\n\v\f\r"


def _least(rows):
    """Cheapest (cost, audit, lines) of one conversation; rows are (initial, fault, text)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}

    def insert_all(states):
        states = dict(states)
        for _ in range(3):
            for last, (cost, audit, lines) in list(states.items()):
                for new in follow[last].replace("s", ""):
                    name = {"u": "user", "a": "assistant"}[new]
                    way = (cost + 5, audit + "I", (*lines, f"{name}:"))
                    states[new] = min(states.get(new, way), way)
        return states

    for role, fault, text in rows:
        after = {}
        for last, (cost, audit, lines) in insert_all(best).items():
            ways = [(last, (cost + 2, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role[:1] and role[:1] in follow[last]:
                    ways.append((role[:1], (cost + extra, audit + "K", (*lines, f"{role}:{text}"))))
                for new in follow[last].replace("s", ""):
                    name = {"u": "user", "a": "assistant"}[new]
                    ways.append((new, (cost + extra + 1, audit + "R", (*lines, f"{name}:{text}"))))
            for new, way in ways:
                after[new] = min(after.get(new, way), way)
        best = after
    return min(way for last, way in insert_all(best).items() if last in ("", "a"))


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(SPACE)
        kind = "blank" if not visible else "duplicate" if (role, text) in seen else ""
        found.append(kind or ("" if visible[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return found


def _expected(turns):
    """The whole report of one conversation given as (turn, role, text) rows."""
    clean = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    clean.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    rows = [(role, text) for _, role, text in clean]
    faults = _faults(rows)
    numbers = {turn for turn, _, _ in clean if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, lines = _least([(role, fault, text) for (role, text), fault in zip(rows, faults, strict=True)])
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_search_finds_the_least_audit_of_every_short_conversation():
    kinds = ["", "truncated", "blank", "duplicate"]
    for n in range(4):
        for codes in itertools.product(range(16), repeat=n):
            rows = [("suax"[code % 4], kinds[code // 4], "") for code in codes]
            assert repair.cheapest_repair(bytes(codes)) == _least(rows)[:2], codes


def test_search_finds_the_least_audit_of_long_conversations():
    rng = random.Random(3)
    for _ in range(300):
        codes = bytes(rng.choices(range(16), weights=[2, 9, 9, 1, 1, 3, 3, 1, 1, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(4, 60)))
        rows = [("suax"[code % 4], ["", "truncated", "blank", "duplicate"][code // 4], "") for code in codes]
        assert repair.cheapest_repair(codes) == _least(rows)[:2], codes


def test_search_takes_a_very_long_conversation():
    cost, audit = repair.cheapest_repair(bytes([1, 2] * 50_000 + [1]))
    assert (cost, len(audit)) == (2, 100_001)


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: odd roles, nulls, blank and cut texts, repeated rows and numbers."""
    rng = random.Random(11)
    texts = ["Hello.", "Hello.", "What now?", "It goes on", "  ", "", None, "Yes!\n", "é ", "No. And", "a" * 50_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            row = (conv, None if rng.random() < 0.05 else turn + rng.choice([0, 0, 0, 1]), rng.choice(roles), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return [*rows, (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]


def test_reports_and_mended_texts(spark, turns):
    df = spark.createDataFrame([(*r, "x", "y") for r in turns], "conv_id long, turn int, role string, text string, code string, audit string")
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(df.repartition(5)).collect()}
    want = {conv: _expected([r[1:] for r in turns if r[0] == conv]) for conv in {r[0] for r in turns}}
    assert got == want


def test_mended_turns_are_sound_conversations(spark, turns):
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    mended = repair.repaired_turns(df, repair.structure_reports(df)).collect()
    of = {}
    for r in sorted(mended, key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.position)):
        of.setdefault(r.conv_id, []).append(r)
    for rows in of.values():
        assert [r.position for r in rows] == list(range(len(rows)))
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in rows))
    assert [(r.role, r.text) for r in of[None]] == [("user", "Who?"), ("assistant", "Me.")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair.repair_conversations(empty).collect() == []
