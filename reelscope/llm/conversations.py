"""Find structural faults in chat conversations and repair them at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted, or put in
empty. What a turn costs depends only on its symbol, its role's initial and its
fault, so equal turns in a row are one run, and the cheapest way through a run
of n turns is the n-th min-plus power of one small matrix. Powers of two are
cached, which makes the cost of a run take log n steps. Only the list of edits,
which has a letter for every turn anyway, is written out turn by turn.

Texts play no part in that: Spark marks blank, unfinished and repeated turns
first and sends just these marks to the conversation's task. The texts follow
once, sorted, and flow past the edits without being held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
SOUND, TRUNCATED, UNUSABLE = range(3)
#: What the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER_ADDING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 60
_TURNS_AT_ONCE = 1024
ROWS_AT_ONCE, CHARS_AT_ONCE = 10_000, 4_000_000

Symbol = tuple[str, int]
Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]

_COUNTS = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
_REPORT = pa.schema([("conv_id", pa.int64()), *_COUNTS, ("audit", pa.string())])
_LINES = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


def _after_keeping(initial: str, state: int) -> int | None:
    """The state after a turn of this role, or None where it may not follow."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    added = _AFTER_ADDING[state]
    return added if initial == _ROLES[added][0] else None


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _apply(a: Matrix, costs: Costs) -> Costs:
    return tuple(min(x + y for x, y in zip(row, costs)) for row in a)


def _added(costs: Iterable[int]) -> Costs:
    """The least cost from each state when empty turns may come first."""
    least = list(costs)
    for _ in range(2):
        least = [min(least[s], COSTS[INSERT] + least[_AFTER_ADDING[s]]) for s in range(4)]
    return tuple(least)


@cache
def _power(symbol: Symbol, exponent: int) -> Matrix:
    """Least costs from state to state over 2 ** exponent turns of one symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _times(half, half)
    initial, fault = symbol
    one = [[_NEVER] * 4 for _ in range(4)]
    for state in range(4):
        one[state][state] = COSTS[DELETE]
        if fault != UNUSABLE:
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            one[state][_AFTER_ADDING[state]] = COSTS[REROLE] + extra
            kept = _after_keeping(initial, state)
            if kept is not None:
                one[state][kept] = extra
    return tuple(zip(*(_added(column) for column in zip(*one))))


def _before(symbol: Symbol, turns: int, after: Costs) -> Costs:
    """Least costs to the end from before `turns` equal turns, given those from after them."""
    exponent = 0
    while turns:
        if turns & 1:
            after = _apply(_power(symbol, exponent), after)
        turns >>= 1
        exponent += 1
    return after


@lru_cache(maxsize=50_000)
def cheapest_edits(runs: tuple[tuple[Symbol, int], ...]) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the first in ASCII order of the cheapest lists of edits.

    `runs` holds (symbol, number of turns in a row), a symbol being the role's
    initial and SOUND, TRUNCATED or UNUSABLE.
    """
    goals = [_added((0, _NEVER, _NEVER, 0))]
    for symbol, turns in reversed(runs):
        goals.append(_before(symbol, turns, goals[-1]))
    cost, state, edits = goals.pop()[NOTHING], NOTHING, []
    for (symbol, turns), goal in zip(runs, reversed(goals)):
        extra = TRUNCATED_COST if symbol[1] == TRUNCATED else 0
        while turns:
            block = (turns - 1) % _TURNS_AT_ONCE + 1
            turns -= block
            costs = [_before(symbol, turns, goal)]
            for _ in range(block):
                costs.append(_before(symbol, 1, costs[-1]))
            for here, after in zip(reversed(costs), reversed(costs[:-1])):
                while here[state] != COSTS[DELETE] + after[state] and here[state] == COSTS[INSERT] + here[_AFTER_ADDING[state]]:
                    edits.append(INSERT)
                    state = _AFTER_ADDING[state]
                kept = None if symbol[1] == UNUSABLE else _after_keeping(symbol[0], state)
                if here[state] == COSTS[DELETE] + after[state]:
                    edits.append(DELETE)
                elif kept is not None and here[state] == extra + after[kept]:
                    edits.append(KEEP)
                    state = kept
                else:
                    edits.append(REROLE)
                    state = _AFTER_ADDING[state]
    while state in (SYSTEM, USER):
        edits.append(INSERT)
        state = _AFTER_ADDING[state]
    return cost, "".join(edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows, cut by their number and by the length of their last column."""
    held, chars = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) == ROWS_AT_ONCE or chars >= CHARS_AT_ONCE:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def _report(conversation: int | None, turns: Iterable[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation, whose turns arrive in order."""
    found, illegal, numbers, low, high, last_number = [0, 0, 0], 0, 0, None, None, None
    runs, before = [], None
    for _, number, initial, blank, repeated, unfinished in turns:
        if number is not None and number != last_number:
            numbers, low, high, last_number = numbers + 1, number if low is None else low, number, number
        fault = UNUSABLE if blank or repeated else TRUNCATED if unfinished else SOUND
        if fault:
            found[0 if blank else 1 if repeated else 2] += 1
        if before is not None and before + initial not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        if runs and runs[-1][0] == (initial, fault):
            runs[-1][1] += 1
        else:
            runs.append([(initial, fault), 1])
    cost, audit = cheapest_edits(tuple(map(tuple, runs)))
    return conversation, high - low + 1 - numbers if numbers else 0, *found, illegal, cost, audit


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with what sorts them: number, role, the start of the text, and a digest of role and text."""
    named = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return named.withColumn("start", F.substring("text", 1, 64)).withColumn("digest", F.unhex(F.md5(F.concat("role", F.lit("\0"), "text"))))


_ORDER = ["turn", "role", "start", "digest"]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by number, nulls first, and within a number by role and text. A
    null role or text counts as empty, and turns without a conv_id are one
    conversation. Returns one row per conversation:

    * gaps: numbers missing between its lowest and its highest turn,
    * blank, duplicate, truncated: turns by their first fault, which is having
      no text, repeating an earlier role and text, or not ending a sentence,
    * illegal: neighbours whose roles may not follow each other,
    * cost and audit: the least cost of a repair and its edits, one letter each
      (Keep, Rerole, Delete, Insert), the first in ASCII order of equally cheap ones.
    """
    bare = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    first = Window.partitionBy("conv_id", "digest").orderBy("turn")
    marks = _turns(turns).select(
        "conv_id", *_ORDER, F.substring("role", 1, 1).alias("initial"), (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("unfinished"),
    )
    marks = marks.withColumn("repeated", F.row_number().over(first) > 1)
    marks = marks.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER, "repeated")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(*one) for one in groupby(_rows(batches), itemgetter(0))), _REPORT)

    return marks.select("conv_id", "turn", "initial", "blank", "repeated", "unfinished").mapInArrow(report, from_arrow_schema(_REPORT))


def _repaired(conversation: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """What is left of a conversation's turns; the list of its edits arrives before them."""
    state, position = NOTHING, 0
    for edit in next(rows)[2]:
        role, text = ("", "") if edit == INSERT else next(rows)[1:]
        if edit == DELETE:
            continue
        state = _after_keeping(role[:1], state) if edit == KEEP else _AFTER_ADDING[state]
        yield conversation, position, edit, role if edit == KEEP else _ROLES[state], text
        position += 1


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits that `audit_conversations` found for the same turns.

    Returns (conv_id, position, edit, role, text), a row per turn of the repaired
    conversations, position counting from 0. The rows of one conversation come
    together and in order. Conversations that lose all turns have no rows.
    """
    texts = _turns(turns).select("conv_id", F.lit(1).alias("part"), *_ORDER, "text")
    edits = audits.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    both = texts.unionByName(edits, allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", *_ORDER)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter(0))
        return _batches((line for one in conversations for line in _repaired(*one)), _LINES)

    return both.select("conv_id", "role", "text").mapInArrow(repair, from_arrow_schema(_LINES))


def digest_conversations(lines: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text` lines, joined by newlines.

    Takes the result of `repair_conversations` as it is, since it relies on its order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, turns in groupby(_rows(batches), itemgetter(0)):
                found = hashlib.sha256()
                for _, position, role, text in turns:
                    found.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conversation, found.hexdigest()

        return _batches(digests(), _DIGESTS)

    return lines.select("conv_id", "position", "role", "text").mapInArrow(digest, from_arrow_schema(_DIGESTS))
