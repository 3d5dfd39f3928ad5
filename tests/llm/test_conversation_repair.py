"""Conversation repair against an exhaustive search over edits, on made-up symbols and chat turns."""
import random
from functools import lru_cache

import pytest

from tripscope.llm.conversation_repair import GONE, Plan, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault int, place int"  # the last two clash with names used inside


def _search(symbols: tuple) -> tuple[int, str]:
    """Cheapest cost and, of its audits, the first by letter, trying every edit at every row."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(symbols) and last in ("", "a") else []
        turn = follow[last]
        if inserted < 3:
            found.append(_add(2, "I", best(at, turn, inserted + 1)))
        if at < len(symbols):
            initial, fault = symbols[at]
            found.append(_add(3, "D", best(at + 1, last, 0)))
            if fault < 2:
                found.append(_add(2 + fault, "R", best(at + 1, turn, 0)))
                if initial == turn or initial == "s" and last == "":
                    found.append(_add(fault, "K", best(at + 1, initial, 0)))
        return min(found) if found else (10**9, "")

    return best(0, "", 0)


def _add(cost: int, letter: str, rest: tuple[int, str]) -> tuple[int, str]:
    return cost + rest[0], letter + rest[1]


def _plan(symbols) -> str:
    plan = Plan()
    for symbol in symbols:
        plan.add(symbol)
    return "".join(plan.edits())


@pytest.mark.parametrize("seed", range(4))
def test_plans_are_the_first_of_the_cheapest(seed):
    rng = random.Random(seed)
    kinds = [(initial, fault) for initial in ("s", "u", "a", " ", "") for fault in (0, 1)] + [GONE]
    for _ in range(400):
        symbols = []
        while len(symbols) < rng.randrange(1, 14):
            symbols += [rng.choice(kinds)] * rng.choice([1, 1, 1, 2, 5])
        assert _plan(symbols) == _search(tuple(symbols))[1], symbols


def test_long_runs():
    assert _plan([GONE] * 100_001) == "D" * 100_001
    long = _plan([("u", 0)] * 100_000)
    assert long.replace("I", "").count("D") == 0 and len(long.replace("I", "")) == 100_000
    short = _plan([("u", 0)] * 100)
    assert short == _search((("u", 0),) * 100)[1]


def test_rows_are_repaired_in_order(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."),
        (1, 5, "user", " \t"), (1, 6, "user", "And then"),
        (2, None, "assistant", "Hm."), (2, 1, None, None),
        (3, 4, "user", None),
    ]
    table = spark.createDataFrame([(*r, 7, 8) for r in rows], SCHEMA).repartition(4)
    found = {}
    for r in repair_conversations(table).collect():
        found.setdefault(r.conv_id, []).append((r.turn, r.role, r.text, r.fault, r.edit))
    assert found[1] == [
        (0, "system", "Be brief.", None, "K"), (1, "user", "Hello?", None, "K"), (2, "assistant", "Yes.", None, "K"),
        (2, None, "Yes.", "duplicate", "D"), (5, None, " \t", "blank", "D"), (6, None, "And then", "truncated", "D")]
    assert found[2] == [(None, "user", "", None, "I"), (None, "assistant", "Hm.", None, "K"), (1, None, "", "blank", "D")]
    assert found[3] == [(4, None, "", "blank", "D")]
    report = {r.conv_id: tuple(r)[1:8] for r in repair_report(table).collect()}
    assert report == {1: (2, 1, 1, 1, 2, 9, "KKKDDD"), 2: (0, 1, 0, 0, 1, 5, "IKD"), 3: (0, 1, 0, 0, 0, 3, "D")}


def test_one_long_conversation_and_none(spark):
    turns = [(9, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(6000)]
    table = spark.createDataFrame([(*t, 0, 0) for t in turns], SCHEMA)
    (row,) = repair_report(table).collect()
    assert (row.cost, row.audit) == (0, "K" * 6000)
    assert repair_report(table.limit(0)).collect() == []
