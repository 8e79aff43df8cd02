"""Conversations put into the order that training expects, at the least cost.

A proper conversation has an optional system turn and then pairs of a user's and
an assistant's turn. Its turns may be kept, given another role or deleted, and
empty turns may be inserted. The cheapest edits are the lightest derivation in a
weighted hypergraph, found with an agenda as Knuth described: an item says that
the last so many rows can be finished from a state of the grammar; a row and a
finished item together derive the next one. Items leave the agenda in order of
cost, so the first derivation of an item that leaves it is its lightest, and the
search ends when the item of the whole conversation does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The grammar: in a state, the initial of the next role leads to a state.
#: A conversation may end in state 0, which has no turns, and after an assistant.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
#: The role that an inserted or changed turn takes in each state.
WANTED = {0: "user", 1: "user", 2: "assistant", 3: "user"}

CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

WHITE = "\x20\t\n\v\f\r"
BATCH_CHARS = 1 << 20


@lru_cache(maxsize=1 << 12)
def cheapest_edits(shape: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the edits in order: K to
    keep a row, R to change its role, D to delete it and I to insert a turn. Of
    equally cheap edits the least in ASCII order is given.

    ``shape`` has two characters for every row: the initial of its role, and
    ``x`` if it must go, ``-`` if it is truncated, else a space.

    Items with equal costs leave the agenda by the number of rows they cover and
    then by their first edit. Each edit leads to one item only, so the least first
    edit of every item gives the least text of all edits.
    """
    rows = len(shape) // 2
    agenda = [(0, 0, "", state) for state in ENDS]
    first: dict[tuple[int, int], str] = {}
    while True:
        cost, covered, edit, state = heappop(agenda)
        if (covered, state) in first:
            continue
        first[covered, state] = edit
        if (covered, state) == (rows, 0):
            break
        before = [(s, initial) for (s, initial), after in MOVES.items() if after == state]
        for s, initial in before:
            if WANTED[s][0] == initial:
                heappush(agenda, (cost + INSERT, covered, "I", s))
        if covered == rows:
            continue
        role, fault = shape[2 * (rows - covered - 1):][:2]
        heappush(agenda, (cost + DELETE, covered + 1, "D", state))
        if fault == "x":
            continue
        kept = cost + (TRUNCATED if fault == "-" else 0)
        for s, initial in before:
            if role == initial:
                heappush(agenda, (kept, covered + 1, "K", s))
            if WANTED[s][0] == initial:
                heappush(agenda, (kept + CHANGE_ROLE, covered + 1, "R", s))

    edits, state, row = [], 0, 0
    while edit := first[rows - row, state]:
        edits.append(edit)
        if edit != "D":
            state = MOVES[state, shape[2 * row] if edit == "K" else WANTED[state][0]]
        row += edit != "I"
    return cost, "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The turns (role and text) that ``edits`` make of ``turns``."""
    state, left = 0, iter(turns)
    for edit in edits:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = WANTED[state]
        state = MOVES[state, role[0]]
        yield role, text


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """One conversation's faults and its repaired turns."""
    seen: set[tuple[str, str]] = set()
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    shape = []
    for role, text in turns:
        said = text.rstrip(WHITE)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            count[fault] += 1
        shape.append((role[:1] or " ") + {None: " ", "truncated": "-"}.get(fault, "x"))
    cost, audit = cheapest_edits("".join(shape))
    known = {n for n in numbers if n is not None}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, **count,
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(shape, shape[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation, its faults and how it is repaired.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``illegal`` the neighbours whose roles may not follow each other. ``blank``,
    ``duplicate`` (role and text came before) and ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end) count rows by their first such fault; blank and duplicate
    rows are deleted, truncated ones cost more to keep. ``cost`` and ``audit`` are
    those of the cheapest edits, and ``turns`` is the repaired conversation, an
    array of ``role`` and ``text``.

    Rows are ordered by turn number, NULL first, then role and text, so repeated
    rows and numbers are turns like any other. NULL roles and texts count as one
    space, and a NULL id is an id like any other. An empty table gives no rows. A
    conversation is one row of the result, so it must fit in a task's memory; a
    task holds one of them at a time, and those that it has not yet passed on.
    """
    def value(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(" ")).alias(name)

    rows = turns.select(id_column, F.col(turn_column).cast("long"), value(role_column), value(text_column))
    found = T.StructType([rows.schema[0], *T._parse_datatype_string(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "turns array<struct<role string, text string>>")])
    arrow = to_arrow_schema(found)

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, held = [], 0
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for conversation, group in groupby(lines, itemgetter(0)):
            _, numbers, roles, texts = zip(*group)
            ready.append({id_column: conversation, **_repair(numbers, list(zip(roles, texts)))})
            held += sum(map(len, texts))
            if held > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(ready, arrow)
                ready, held = [], 0
        yield pa.RecordBatch.from_pylist(ready, arrow)

    return (rows.repartition(id_column).sortWithinPartitions(id_column, turn_column, role_column, text_column)
            .mapInArrow(repaired, found))
