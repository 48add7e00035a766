"""Conversation repair against a search of all edits, and whole reports against a plain rewrite."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import farebox.llm.conversations as conversations
from farebox.llm.conversations import TURNS, cheapest_edits, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def all_edits(turns, inserts=2):
    """The cheapest edits found by trying every choice for every turn, with few insertions."""
    options = []
    for turn in turns:
        extra = 5 if turn.isupper() else 0
        stay = [] if turn == "-" else [("K", turn.lower(), extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        options.append([("D", "", 2), *stay])
    best = None
    for choice in itertools.product(*options):
        for n in range(inserts + 1):
            for slots in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                for given in itertools.product("ua", repeat=n):
                    added = [[] for _ in range(len(turns) + 1)]
                    for slot, role in zip(slots, given, strict=True):
                        added[slot].append(("I", role, 5))
                    way = [*added[0]]
                    for k, edit in enumerate(choice):
                        way += [edit, *added[k + 1]]
                    if SOUND.match("".join(role for _, role, _ in way)):
                        found = sum(cost for _, _, cost in way), "".join(edit for edit, _, _ in way)
                        best = min(found, best or found)
    return best


def test_edits_equal_a_search_of_all(monkeypatch):
    rng = random.Random(3)
    cases = ["", *TURNS, *("".join(rng.choices(TURNS, k=rng.randint(2, 4))) for _ in range(150))]
    expected = {case: all_edits(case) for case in cases}
    assert {case: cheapest_edits(case) for case in cases} == expected
    monkeypatch.setattr(conversations, "PIECE", 2)
    assert {case: cheapest_edits(case) for case in cases} == expected


def test_long_conversation():
    sound = "s" + "ua" * 5000
    assert cheapest_edits(sound) == (0, "K" * len(sound))
    assert cheapest_edits(sound[:4000] + "-" + sound[4000:])[0] == 2


def report(rows):
    """The report of one conversation's rows of role and text, in order, with the edits of ``cheapest_edits``."""
    seen, letters, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            faults[fault] += 1
    numbers = {turn for turn, _, _ in rows if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    cost, audit = cheapest_edits(letters)
    out, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            given = "assistant" if out and out[-1].startswith("user:") else "user"
            out.append(f"{role if edit == 'K' else given}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_turns():
    """Chat turns made up for the test, with every kind of fault."""
    rng = random.Random(6)
    rows = [(900, None, "user", "Hello?"), (900, None, "user", "Hello?"), (901, 3, None, None), (902, 0, "tool", " \n")]
    for conv in range(60):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["user", "assistant"]) if turn % 5 == 4 else ("user", "assistant")[turn % 2] if conv % 3 or turn else "system"
            text = rng.choice(["é {}.", "no end {}", "{}?! \n", " ", "", "same."]).format(turn)
            rows += [(conv, turn + (turn > 3), role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def test_reports_and_turns(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    expected = {}
    for conv in {r[0] for r in rows}:
        own = [(turn, role or " ", text or ("" if text == "" else " ")) for c, turn, role, text in rows if c == conv]
        expected[conv] = report(own)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert got == expected
    kept = repaired_turns(turns, plan_repairs(turns)).collect()
    by_conv = {}
    for r in sorted(kept, key=lambda r: (r.conv_id, r.place)):
        by_conv[r.conv_id] = by_conv.get(r.conv_id, "") + r.role[0]
    assert all(SOUND.match(roles) for roles in by_conv.values())


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
