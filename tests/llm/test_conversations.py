"""Repair of chat conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re

from hypothesis import given, settings, strategies as st

from reelscope.llm.conversations import (
    SOUND, TRUNCATED, UNUSABLE, audit_conversations, cheapest_edits, digest_conversations, repair_conversations,
)

TURNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest_by_search(symbols: list[tuple[str, int]]) -> tuple[int, str]:
    """Try edits in the order of their cost, then of their letters, until the roles are in order."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(2, "I", at, "u"), (2, "I", at, "a")]
        if at < len(symbols):
            initial, fault = symbols[at]
            steps.append((3, "D", at + 1, ""))
            if fault != UNUSABLE:
                extra = int(fault == TRUNCATED)
                steps += [(2 + extra, "R", at + 1, "u"), (2 + extra, "R", at + 1, "a"), (extra, "K", at + 1, initial or "?")]
        for more, letter, then, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, audit + letter, then, roles + role))


SYMBOLS = st.tuples(st.sampled_from(["s", "u", "a", "x", ""]), st.sampled_from([SOUND, TRUNCATED, UNUSABLE]))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(SYMBOLS, st.integers(1, 4)), max_size=5))
def test_edits_are_the_cheapest_and_first(runs):
    assert cheapest_edits(tuple(runs)) == cheapest_by_search([symbol for symbol, turns in runs for _ in range(turns)])


def test_long_runs_cost_the_same_as_turn_by_turn():
    runs = ((("u", SOUND), 3000), (("a", TRUNCATED), 1), (("a", UNUSABLE), 2000))
    cost, audit = cheapest_edits(runs)
    assert cost == sum({"K": 0, "R": 2, "D": 3, "I": 2}[letter] for letter in audit) + 1
    assert len(audit.replace("I", "")) == 5001
    assert (cost, audit) == cheapest_by_search([symbol for symbol, turns in runs for _ in range(turns)])


def repaired(spark, rows) -> dict:
    turns = spark.createDataFrame(rows, TURNS)
    audits = audit_conversations(turns).cache()
    lines = repair_conversations(turns, audits)
    digests = {row["conv_id"]: row["sha256"] for row in digest_conversations(lines).collect()}
    texts: dict = {}
    for row in lines.orderBy("conv_id", "position").collect():
        texts.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert digests == {key: hashlib.sha256("\n".join(found).encode()).hexdigest() for key, found in texts.items()}
    return {row["conv_id"]: (tuple(row)[1:], texts.get(row["conv_id"], [])) for row in audits.collect()}


def test_faults_and_repairs_of_small_conversations(spark):
    long = "word " * 300_000 + "end."
    found = repaired(spark, [
        (1, 2, "assistant", "Yes.", "x"), (1, 1, "user", "Is it?", "x"),
        (2, 0, "system", "Be kind.", None), (2, 4, "user", "Well", None), (2, 4, "user", "Well", None), (2, 5, "assistant", " \t", None),
        (3, None, None, None, None), (3, None, "", "", None),
        (4, 0, "user", long, None), (4, 1, "assistant", long, None), (4, 2, "user", long, None),
        (None, 0, "tool", "Done!", None),
    ])
    assert found == {
        1: ((0, 0, 0, 0, 0, 0, "KK"), ["user:Is it?", "assistant:Yes."]),
        2: ((3, 1, 1, 1, 1, 9, "KKDDI"), ["system:Be kind.", "user:Well", "assistant:"]),
        3: ((0, 2, 0, 0, 1, 6, "DD"), []),
        4: ((0, 0, 1, 0, 0, 3, "KKD"), [f"user:{long}", f"assistant:{long}"]),
        None: ((0, 0, 0, 0, 0, 3, "D"), []),
    }
    assert repaired(spark, []) == {}
