"""Repair conversations so that user and assistant take turns, with the fewest and smallest edits.

A row is a symbol: the speaker and its fault, if any. Over each symbol, the least cost from every
state of the dialogue to its end follows from that after the symbol by a small min-plus matrix.
Runs of equal symbols are crossed at once with powers of that matrix; then the choices are
unrolled from the start.

A conversation's symbols reach its task before its texts. Texts are therefore edited as they
stream by and never held, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from tripscope.llm.byte_text import map_texts, small_batches

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a row is free
SPACE = " \t\n\x0b\x0c\r"
BLANK_FAULT, DUPLICATE_FAULT, TRUNCATED_FAULT = "blank", "duplicate", "truncated"

# States of the dialogue: nothing yet, after the system prompt, after a user turn, after an assistant turn.
START, PROMPTED, ASKED, ANSWERED = range(4)
STATES = range(4)
NEXT = (ASKED, ASKED, ANSWERED, ASKED)  # state after the turn that must follow
SPEAKER = {ASKED: "user", ANSWERED: "assistant"}
FAR = float("inf")

Costs = tuple[float, ...]
#: Speaker's initial, and 0 for a sound row or 1 for a truncated one; GONE for a row that must go, whoever speaks.
Symbol = tuple[str, int]
GONE: Symbol = ("", 2)


def _kept(state: int, initial: str) -> int | None:
    """State after a row that keeps its role, if that role may come now."""
    if state == START and initial == "s":
        return PROMPTED
    return NEXT[state] if SPEAKER[NEXT[state]][0] == initial else None


def with_insertions(costs: Costs) -> Costs:
    """Least costs when turns may be inserted first."""
    best = list(costs)
    for _ in STATES:
        best = [min(best[q], INSERT + best[NEXT[q]]) for q in STATES]
    return tuple(best)


END = with_insertions((0, FAR, FAR, 0))  # a dialogue may be empty, or end with an answer


@lru_cache(maxsize=None)
def transition(symbol: Symbol) -> tuple[Costs, ...]:
    """Least cost from each state before a row to each state after it."""
    initial, fault = symbol
    rows = []
    for q in STATES:
        to = [FAR] * 4
        to[q] = DELETE
        if fault < 2:
            to[NEXT[q]] = min(to[NEXT[q]], REROLE + fault * TRUNCATED)
            kept = _kept(q, initial)
            if kept is not None:
                to[kept] = min(to[kept], fault * TRUNCATED)
        rows.append(to)
    columns = [with_insertions(tuple(rows[q][p] for q in STATES)) for p in STATES]
    return tuple(zip(*columns))


@lru_cache(maxsize=4096)
def power(symbol: Symbol, log_rows: int) -> tuple[Costs, ...]:
    """The transition over 2**log_rows rows of one symbol."""
    if not log_rows:
        return transition(symbol)
    half = power(symbol, log_rows - 1)
    return tuple(tuple(min(half[q][m] + half[m][p] for m in STATES) for p in STATES) for q in STATES)


@lru_cache(maxsize=100_000)
def before_run(symbol: Symbol, rows: int, after: Costs) -> tuple[Costs, int]:
    """Costs before a run of rows, given those after it: relative to the least one, and that one."""
    for k in range(rows.bit_length()):
        if rows >> k & 1:
            over = power(symbol, k)
            after = tuple(min(over[q][p] + after[p] for p in STATES) for q in STATES)
    least = min(after)
    return _SHARED.setdefault(tuple(c - least for c in after), tuple(c - least for c in after)), int(least)


_SHARED: dict[Costs, Costs] = {}  # relative costs take few values, so long conversations hold references to them


def _after_each_row(symbol: Symbol, rows: int, after: Costs) -> Iterator[Costs]:
    """Relative costs after the first, second, ... row of a run."""
    if rows == 1:
        yield after
        return
    first = rows // 2
    yield from _after_each_row(symbol, first, before_run(symbol, rows - first, after)[0])
    yield from _after_each_row(symbol, rows - first, after)


@lru_cache(maxsize=100_000)
def choose(symbol: Symbol, state: int, after: Costs) -> tuple[str, int]:
    """Edits up to and including a row, and the state after it; of equally cheap ones the first by letter."""
    over = transition(symbol)
    cost = [min(over[q][p] + after[p] for p in STATES) for q in STATES]
    edits = ""
    while True:
        if DELETE + after[state] == cost[state]:
            return edits + "D", state
        if INSERT + cost[NEXT[state]] == cost[state]:
            edits, state = edits + "I", NEXT[state]
            continue
        kept = _kept(state, symbol[0])
        if symbol[1] < 2 and kept is not None and symbol[1] * TRUNCATED + after[kept] == cost[state]:
            return edits + "K", kept
        return edits + "R", NEXT[state]


class Plan:
    """The symbols of one conversation as runs, and the cheapest edits for them."""

    def __init__(self) -> None:
        self.symbols: list[Symbol] = []
        self.rows = array("q")

    def add(self, symbol: Symbol) -> None:
        if self.symbols and self.symbols[-1] == symbol:
            self.rows[-1] += 1
        else:
            self.symbols.append(symbol)
            self.rows.append(1)

    def edits(self) -> Iterator[str]:
        """Letters for each row: any number of I, then D, K or R; at the end those of turns to add, if any.

        D deletes, I inserts a turn without text, K keeps, R changes the role. Of all cheapest
        repairs this is the one whose letters come first in alphabetical order.
        """
        after = [END]
        for symbol, rows in zip(reversed(self.symbols), reversed(self.rows)):
            after.append(before_run(symbol, rows, after[-1])[0])
        state = START
        after.pop()
        for symbol, rows in zip(self.symbols, self.rows):
            for costs in _after_each_row(symbol, rows, after.pop()):
                letters, state = choose(symbol, state, costs)
                yield letters
        letters = ""
        while END[state]:
            letters, state = letters + "I", NEXT[state]
        yield letters


REPAIRED = "turn bigint, old_role string, role string, text string, fault string, edit string"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plan, edits, left, state = Plan(), iter(()), 0, START
    for batch in small_batches(batches):
        out: list[tuple] = []

        def insert(letters: str) -> None:
            nonlocal state
            for _ in letters:
                state = NEXT[state]
                out.append((conv, None, None, SPEAKER[state], "", None, "I"))

        for conv, symbols_only, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if symbols_only:
                plan.add(GONE if fault in (BLANK_FAULT, DUPLICATE_FAULT) else (role[:1], int(fault == TRUNCATED_FAULT)))
                left += 1
                continue
            if left and plan.symbols:  # the first text: the plan is complete
                edits, plan, state = plan.edits(), Plan(), START
            letters = next(edits)
            insert(letters[:-1])
            new = None
            if letters[-1] == "K":
                new, state = role, _kept(state, role[:1])
            elif letters[-1] == "R":
                state = NEXT[state]
                new = SPEAKER[state]
            out.append((conv, turn, role, new, text, fault, letters[-1]))
            left -= 1
            if not left:
                insert(next(edits))
        columns = list(zip(*out)) or [()] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], batch.schema.types[0]), pa.array(columns[1], pa.int64()), *(pa.array(c, pa.string()) for c in columns[2:])],
            ["conv_id", "turn", "old_role", "role", "text", "fault", "edit"])


def find_faults(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault: blank, duplicate (of an earlier row), truncated or NULL; the first that holds.

    A row is truncated if its last character other than white space doesn't end a sentence. NULL roles and texts count as empty.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    said = F.rtrim("text", F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "fault", F.when(said == "", BLANK_FAULT).when(again, DUPLICATE_FAULT).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED_FAULT))


def _symbols_then_texts(rows: DataFrame) -> DataFrame:
    """Every row twice: first all of a conversation without their texts, then all with them, both in order."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", F.col("fault") == DUPLICATE_FAULT)
    return (
        find_faults(rows).withColumn("place", F.row_number().over(order))
        .withColumn("symbols_only", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("text", F.when(~F.col("symbols_only"), F.col("text")))
        .sortWithinPartitions("conv_id", F.desc("symbols_only"), "place")
        .select("conv_id", "symbols_only", "turn", "role", "text", "fault"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Edit conversations into an optional system prompt and pairs of a user and an assistant turn, or into nothing.

    rows: conv_id, turn, role, text; ordered by turn (NULL first), then role and text. A role is
    known by its first letter. Returns the rows of each conversation in order: conv_id, turn,
    old_role, role (NULL if the row is deleted), text, fault and edit, which is K (keep), R
    (change the role), D (delete) or I (insert a turn without text, whose turn and old_role are
    NULL). Blank rows and duplicates are always deleted. A row with conv_id NULL belongs to one
    conversation with all others. Other columns are ignored.
    """
    return map_texts(_symbols_then_texts(rows), _repair, StructType([rows.schema["conv_id"], *StructType.fromDDL(REPAIRED)]))


class _Summary:
    """What was wrong with one conversation and how it was repaired."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK_FAULT, DUPLICATE_FAULT, TRUNCATED_FAULT), 0)
        self.initial = None
        self.audit = bytearray()
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, turn: int | None, old_role: str | None, role: str | None, text: str, fault: str | None, edit: str) -> None:
        self.audit += edit.encode()
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == TRUNCATED_FAULT and edit != "D" else 0)
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
        if role is not None:
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest()


SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *(column.split()[0] for column in SUMMARY.split(", "))]
    kind = None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:7]), *(pa.array(c, pa.string()) for c in columns[7:])], names)

    conv, summary = None, None
    for batch in batches:
        kind, done = batch.schema.types[0], []
        for own, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if summary is None or own != conv:
                if summary is not None:
                    done.append((conv, *summary.row()))
                conv, summary = own, _Summary()
            summary.add(*row)
        if done:
            yield rows(done)
    if summary is not None:
        yield rows([(conv, *summary.row())])


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation about what ``repair_conversations`` finds and does.

    gaps counts missing turn numbers, blank, duplicate and truncated the faulty rows, and illegal
    the neighbours whose roles may not follow each other. cost and audit are those of the edits;
    repaired_sha256 is a digest of the repaired turns, ``role:text`` on lines of their own. A
    digest takes its input in order, so one task reads all texts of a conversation, a few at a time.
    """
    return map_texts(_symbols_then_texts(rows), lambda it: _summarise(_repair(it)), StructType([rows.schema["conv_id"], *StructType.fromDDL(SUMMARY)]))

