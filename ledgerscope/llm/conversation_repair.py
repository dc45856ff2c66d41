"""Repairing conversations whose turns are missing, repeated, cut off or misattributed.

A repaired conversation is empty, or a user and an assistant speak by turns, the
assistant last, after at most one system turn. The cheapest edits that make it so
are found by dynamic programming over what the next turn must be.

Turns of one kind in a row form a run. The costs of passing a run of ``n`` turns
are the ``n``-th power of those of one turn, in the algebra of minimum and sum, so
a run takes as many steps as ``n`` has binary digits. Powers are kept for all
conversations.

Each conversation is read twice from one sorted shuffle: first only what kinds of
turns it has, then the turns to edit. Texts are never gathered, so a conversation
may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from math import inf
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

# What was said last: nothing, the system turn, a user turn, an assistant turn.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
TURN_AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Costs of ending in a state: what is missing is inserted.
END = (0, 2 * COST[INSERT], COST[INSERT], 0)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What a conversation's edits look like, one row each.
EDIT_COLUMNS = ("id", "turn", "role", "text", "fault", "edit", "new_role")
SUMMARY_COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                   "audit string, repaired_sha256 string")

# Turns of one number and role are ordered by this many characters, then by digest.
ORDERING_LETTERS = 64
ROWS_AT_ONCE = 1024


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per edit, a conversation's rows together and in order:
    ``(id, turn, role, text, fault, edit, new_role)``.

    ``edit`` is ``K`` (keep), ``R`` (give the turn ``new_role``), ``D`` (delete) or
    ``I`` (insert an empty turn of ``new_role``; its other columns are null). The
    edits cost least in all (``COST``, and ``TRUNCATED_COST`` for every truncated
    turn that stays); of equally cheap ones, those whose letters come first in the
    alphabet. ``new_role`` is null for deleted turns.

    ``fault`` is a turn's first fault, if any: ``blank`` (only ASCII white space),
    ``duplicate`` (its role and text came before) or ``truncated`` (its last
    character does not end a sentence). The first two kinds must go.

    Turns are ordered by number, those without one first, then by role and text.
    Null roles and texts count as empty. Roles are told apart by their initials.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    known = turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"), fault.alias("fault"),
        F.unhex(F.md5(text)).alias("print"), F.left(text, F.lit(ORDERING_LETTERS)).alias("letters"),
        F.explode(F.array(F.lit(None), text)).alias("text"))
    ordered = known.repartition("id").sortWithinPartitions(
        F.col("id"), F.col("text").isNotNull(), F.col("turn").asc_nulls_first(), "role", "letters", "print")
    given = {"id": id_column, "turn": turn_column, "role": role_column, "text": text_column}
    types = {name: turns.schema[column].dataType.simpleString() for name, column in given.items()}
    schema = ", ".join(f"`{given.get(name, name)}` {types.get(name, 'string')}" for name in EDIT_COLUMNS)
    return _map_stream(ordered.drop("letters"), _edits, schema)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair_conversations``.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles may not follow each other before
    the repair. ``audit`` has the letters of all edits and ``repaired_sha256`` the
    digest of the repaired turns, a line ``role:text`` each.
    """
    id_column = edits.columns[0]
    return _map_stream(edits, _summaries, f"`{id_column}` {edits.schema[id_column].dataType.simpleString()}, {SUMMARY_COLUMNS}")


def _map_stream(df: DataFrame, function, schema: str) -> DataFrame:
    """Rows made by a function that reads a partition's rows as one stream."""
    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE))
        made = function(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        while rows := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_schema)], schema=arrow_schema)

    return df.mapInArrow(run, schema)


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits from ``id, turn, role, fault, print, text``, sorted, each turn first without its text."""
    for key, conversation in groupby(rows, itemgetter(0)):
        letters, state = "", START
        for has_text, turns in groupby(conversation, lambda row: row[5] is not None):
            turns = _with_duplicates(turns)
            if not has_text:
                letters = iter(cheapest_edits((role[:1], fault) for _, role, fault, _ in turns))
                continue
            for turn, role, fault, text in turns:
                while (letter := next(letters)) == INSERT:
                    state = TURN_AFTER[state]
                    yield key, None, None, None, None, INSERT, ROLE[state]
                if letter == DELETE:
                    new_role = None
                elif letter == KEEP:
                    new_role, state = role, STATE_OF[role[:1]]
                else:
                    state = TURN_AFTER[state]
                    new_role = ROLE[state]
                yield key, turn, role, text, fault, letter, new_role
        for _ in letters:
            state = TURN_AFTER[state]
            yield key, None, None, None, None, INSERT, ROLE[state]


def _with_duplicates(turns: Iterator[tuple]) -> Iterator[tuple]:
    seen = set()
    for _, turn, role, fault, digest, text in turns:
        if fault != BLANK and (role, digest) in seen:
            fault = DUPLICATE
        seen.add((role, digest))
        yield turn, role, fault, text


def _summaries(edits: Iterator[tuple]) -> Iterator[tuple]:
    for key, conversation in groupby(edits, itemgetter(0)):
        faults, numbers, first, last = Counter(), 0, None, None
        illegal, before, audit, digest, line_end = 0, "", [], hashlib.sha256(), b""
        for _, turn, role, text, fault, edit, new_role in conversation:
            audit.append(edit)
            faults[fault, edit in (KEEP, REROLE)] += 1
            if role is not None:
                illegal += before != "" and before[:1] + role[:1] not in ("su", "ua", "au")
                before = role or " "
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            if new_role is not None:
                digest.update(line_end + f"{new_role}:{text or ''}".encode())
                line_end = b"\n"
        total = {fault: faults[fault, True] + faults[fault, False] for fault in (BLANK, DUPLICATE, TRUNCATED)}
        cost = sum(COST[edit] for edit in audit) + TRUNCATED_COST * faults[TRUNCATED, True]
        gaps = last - first + 1 - numbers if numbers else 0
        yield key, gaps, *total.values(), illegal, cost, "".join(audit), digest.hexdigest()


# -- the cheapest edits ------------------------------------------------------

STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
Costs = tuple[int, ...]


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> str:
    """The letters of the edits, for turns given as role initial and fault."""
    kinds = (("", DUPLICATE) if fault in (BLANK, DUPLICATE) else (initial if initial in STATE_OF else "", fault)
             for initial, fault in turns)
    runs = [(kind, sum(1 for _ in run)) for kind, run in groupby(kinds)]
    # From the end: what it costs to finish after each power of a run.
    after, steps = END, []
    for kind, count in reversed(runs):
        for exponent in range(count.bit_length()):
            if count >> exponent & 1:
                steps.append((kind, exponent, after))
                after = _finish(_power(kind, exponent), after)
    letters, state = [], START
    for kind, exponent, after in reversed(steps):
        part, state = _unroll(kind, exponent, state, after)
        letters.append(part)
    return "".join(letters) + INSERT * (END[state] // COST[INSERT])


def _finish(costs: tuple[Costs, ...], after: Costs) -> Costs:
    """The least costs to finish from each state, less the least of them, which
    makes equal situations look alike."""
    totals = [min(map(add, row, after)) for row in costs]
    return tuple(total - min(totals) for total in totals)


@lru_cache(maxsize=None)
def _power(kind: tuple, exponent: int) -> tuple[Costs, ...]:
    """The least cost of getting from each state to each by ``2 ** exponent`` turns of a kind."""
    if exponent:
        half = _power(kind, exponent - 1)
        return tuple(tuple(min(map(add, row, column)) for column in zip(*half)) for row in half)
    costs = [[inf] * len(STATES) for _ in STATES]
    for start in STATES:
        state, inserted = start, 0
        # More than two insertions in a row lead nowhere new.
        for _ in range(3):
            for _, cost, new in _edits_of(kind, state):
                costs[start][new] = min(costs[start][new], inserted + cost)
            state, inserted = TURN_AFTER[state], inserted + COST[INSERT]
    return tuple(map(tuple, costs))


def _edits_of(kind: tuple, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: letter, cost and next state, by letter."""
    initial, fault = kind
    yield DELETE, COST[DELETE], state
    if fault != DUPLICATE:
        stays = TRUNCATED_COST if fault == TRUNCATED else 0
        if (state, initial) == (START, "s") or STATE_OF.get(initial) == TURN_AFTER[state]:
            yield KEEP, COST[KEEP] + stays, STATE_OF[initial]
        yield REROLE, COST[REROLE] + stays, TURN_AFTER[state]


@lru_cache(maxsize=1 << 12)
def _unroll(kind: tuple, exponent: int, state: int, after: Costs) -> tuple[str, int]:
    """The first of the cheapest edits of ``2 ** exponent`` turns, and the state they lead to."""
    if exponent:
        half = _finish(_power(kind, exponent - 1), after)
        first, state = _unroll(kind, exponent - 1, state, half)
        second, state = _unroll(kind, exponent - 1, state, after)
        return first + second, state
    costs = _power(kind, 0)
    letters = ""
    while True:
        least = min(map(add, costs[state], after))
        choices = [(letter, new) for letter, cost, new in _edits_of(kind, state) if cost + after[new] == least]
        inserted = TURN_AFTER[state]
        if COST[INSERT] + min(map(add, costs[inserted], after)) == least:
            choices.append((INSERT, inserted))
        letter, state = min(choices)
        letters += letter
        if letter != INSERT:
            return letters, state
