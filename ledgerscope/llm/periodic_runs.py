"""Stretches of a text that repeat with a fixed period, such as a looping generator's.

A batch of texts is one sequence of word numbers, with a mark of its own between
neighbours. It is compressed into a grammar by recompression: in turns, blocks of
one symbol and pairs of different symbols become new symbols. Equal stretches are
compressed alike but for their ends, so two places are compared symbol by symbol
of the grammar instead of word by word.

A run of period ``q`` that holds three periods holds three neighbouring multiples
of ``q`` with the same word. Only these places are extended, for every ``q``: the
number of places to look at is a harmonic sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_texts

LEAST_WORDS = 24
LEAST_PERIODS = 3

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for every text.

    ``runs`` are the maximal stretches of words with a smallest period ``q`` and at
    least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, by start and period;
    they may overlap. ``collapsed`` is the text with one period of each run left,
    words joined by single spaces. Words are separated by ASCII white space. A null
    or empty text has no runs and an empty ``collapsed``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(id_column, text_column), _runs_of_rows,
                     f"`{id_column}` {id_type}, runs {RUNS_TYPE}, collapsed string")


def _runs_of_rows(rows: pa.RecordBatch) -> list:
    # Splitting bytes cuts at ASCII white space only.
    texts = [(text or "").encode().split() for text in rows.column(1).to_pylist()]
    numbers: dict[bytes, int] = {}
    places = [[numbers.setdefault(word, len(numbers)) for word in words] for words in texts]
    marks = len(numbers) + np.arange(len(texts) + 1)
    sequence = np.concatenate([part for mark, words in zip(marks, places) for part in ([mark], words)] + [marks[-1:]])
    begins = np.cumsum([1] + [len(words) + 1 for words in texts])
    runs: list[list[dict]] = [[] for _ in texts]
    dropped = np.zeros(len(sequence) + 1, np.int64)
    for start, period, length in runs_of(sequence.astype(np.int64), max(map(len, texts))).tolist():
        row = int(np.searchsorted(begins, start, "right")) - 1
        runs[row].append({"start": start - int(begins[row]), "length": length, "period": period})
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = np.cumsum(dropped) == 0
    collapsed = [b" ".join(words if not found else [word for word, keep in zip(words, kept[begin:]) if keep]).decode()
                 for words, found, begin in zip(texts, runs, begins)]
    return [rows.column(0), runs, collapsed]


def runs_of(sequence: np.ndarray, longest: int) -> np.ndarray:
    """``start, period, length`` of every run in a sequence, in this order.

    The first and last symbol must occur nowhere else. No run is longer than
    ``longest``.
    """
    levels = list(grammar(sequence))
    # For every place, the furthest end of the runs found that begin up to there.
    reach = np.zeros(len(sequence), np.int64)
    found = [np.empty((0, 3), np.int64)]
    least = 1
    while least <= longest // LEAST_PERIODS:
        place, period = _candidates(sequence, range(least, min(2 * least, longest // LEAST_PERIODS + 1)))
        # A run inside one of a smaller period has that period too.
        new = reach[place] <= place + 2 * period
        place, period = place[new], period[new]
        right = common_length(levels, place, place + period, forward=True)
        left = common_length(levels, place - 1, place + period - 1, forward=False)
        length = left + period + right
        start = place - left
        wanted = (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)) & (reach[start] < start + length)
        runs = np.unique(np.stack([start, period, length], axis=1)[wanted], axis=0)
        np.maximum.at(reach, runs[:, 0], runs[:, 0] + runs[:, 2])
        reach = np.maximum.accumulate(reach)
        found.append(runs)
        least *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def _candidates(sequence: np.ndarray, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """The multiples of each period where the same symbol stands three times in a row."""
    places = []
    for period in periods:
        grid = sequence[::period]
        same = grid[1:] == grid[:-1]
        places.append(np.flatnonzero(same[1:] & same[:-1]) * period)
    return np.concatenate(places), np.repeat(periods, [len(part) for part in places])


class Level(NamedTuple):
    """One step of the compression."""

    symbols: np.ndarray  # the sequence before the step
    parent: np.ndarray   # where each of them went
    first: np.ndarray    # where each symbol after the step begins, and the end
    blocks: bool         # whether blocks were replaced, not pairs

    def room(self, place: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """How many places, this one included, the parent has from here on, and
        whether these are all."""
        parent = self.parent[place]
        begin, end = self.first[parent], self.first[parent + 1]
        return (end - place, place == begin) if forward else (place - begin + 1, place == end - 1)


def grammar(sequence: np.ndarray) -> Iterator[Level]:
    """The steps that compress a sequence into one symbol."""
    names, turn = int(sequence.max()) + 1, 0
    while len(sequence) > 1:
        blocks = turn % 2 == 0
        heads = np.ones(len(sequence), bool)
        if blocks:
            heads[1:] = sequence[1:] != sequence[:-1]
        else:
            # Symbols are dealt to two sides; a pair has one of each, in the order that is commoner.
            side = (sequence * (2 * turn + 0x9E3779B1) >> 15) & 1
            step = np.diff(side)
            heads[1:] = step != (1 if np.count_nonzero(step == 1) * 2 >= np.count_nonzero(step) else -1)
        turn += 1
        if heads.all():
            continue
        first = np.append(np.flatnonzero(heads), len(sequence))
        size = np.diff(first)
        shorter = sequence[first[:-1]]
        joined = np.flatnonzero(size > 1)
        second = size[joined] if blocks else sequence[first[joined] + 1]
        distinct, name = np.unique(shorter[joined] << 32 | second, return_inverse=True)
        shorter[joined] = names + name
        names += len(distinct)
        yield Level(sequence, np.cumsum(heads) - 1, first, blocks)
        sequence = shorter


def common_length(levels: list[Level], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols agree from each of two places on, forward or backward.

    The places differ, and the sequence ends with symbols of their own on both sides.
    """
    step = 1 if forward else -1
    x, y = left.copy(), right.copy()
    # Up: compare what lies before the next common boundary, then whole parents.
    height = np.zeros(len(x), np.int64)
    going = np.arange(len(x))
    for level in levels:
        going = going[level.symbols[x[going]] == level.symbols[y[going]]]
        a, b = x[going], y[going]
        (room_a, whole_a), (room_b, whole_b) = level.room(a, forward), level.room(b, forward)
        move = np.where(whole_a & whole_b, 0, np.minimum(room_a, room_b)) * step
        x[going], y[going] = a + move, b + move
        going = going[(move == 0) | (room_a == room_b)]
        x[going], y[going] = level.parent[x[going]], level.parent[y[going]]
        height[going] += 1
    # Down: different parents differ in their first or second part.
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        going = np.flatnonzero(height > depth)
        a, b = ((level.first[x[going]], level.first[y[going]]) if forward
                else (level.first[x[going] + 1] - 1, level.first[y[going] + 1] - 1))
        move = np.minimum(level.room(a, forward)[0], level.room(b, forward)[0]) if level.blocks else 1
        move = np.where(level.symbols[a] == level.symbols[b], move, 0) * step
        x[going], y[going] = a + move, b + move
    return np.abs(x - left)
