"""Credentials in texts, found by patterns and an inverted index of trigrams.

Each rule's pattern says which three-character strings every match must hold. An
index of a batch of texts lists, for each such trigram, the texts that hold it.
Only texts listed for all trigrams of one alternative are searched with the
pattern. Rules without mandatory trigrams search every text.

The index covers one batch and only the trigrams that rules ask for, so it takes
little memory and is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_texts


class Rule(NamedTuple):
    """A kind of secret: a pattern and the least length of its last group, or of
    the whole match without groups.

    Matches are taken from left to right without overlaps; too short ones are
    dropped. Patterns treat only ASCII letters as equal in either case.
    """

    kind: str
    pattern: str
    least: int = 1
    any_case: bool = False


RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
    # Keys and tokens whose issuers gave them a recognisable beginning.
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("github", r"(?:gh[opsur]_|github_pat_)[A-Za-z0-9_]+", 40),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]+", 15),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"),
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Literal strings that one part of a pattern may stand for, before it counts as unknown.
MOST_STRINGS = 32


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: Iterable[Rule] = RULES) -> DataFrame:
    """``(id, spans)``: the secrets of every text, by start and then in the order of ``rules``.

    Positions are code points, the end exclusive. Spans of different kinds may
    overlap. A null or empty text has no spans.
    """
    rules = tuple(rules)
    id_type = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(id_column, text_column), lambda rows: [rows.column(0), scan(rows.column(1), rules)],
                     f"`{id_column}` {id_type}, spans {SPANS_TYPE}")


def scan(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """The spans of each text."""
    compiled = [_compiled(rule) for rule in rules]
    index = postings(texts, {trigram for _, options in compiled for option in options for trigram in option})
    found: list[list[tuple]] = [[] for _ in texts]
    values: dict[int, str] = {}
    for order, (rule, (pattern, options)) in enumerate(zip(rules, compiled)):
        for row in candidates(index, options, len(texts)):
            if row not in values:
                values[row] = texts[row].as_py() or ""
            for match in pattern.finditer(values[row]):
                start, end = match.span(pattern.groups)
                if end - start >= rule.least:
                    found[row].append((match.start(), order, match.end()))
    return [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(spans)]
            for spans in found]


@lru_cache(maxsize=None)
def _compiled(rule: Rule) -> tuple[re.Pattern, list[frozenset[str]]]:
    return (re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0)), trigram_query(rule.pattern))


# -- the index ---------------------------------------------------------------

def postings(texts: pa.Array, trigrams: Iterable[str]) -> dict[str, set[int]]:
    """For each trigram the numbers of the texts that hold it, in either case.

    A text may be listed wrongly if it holds the trigram together with its
    neighbour, never left out.
    """
    trigrams = sorted(trigrams)
    stored = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(stored.buffers()[1], np.int64)[stored.offset:stored.offset + len(stored) + 1]
    data = np.frombuffer(stored.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    if not trigrams or len(data) < 3:
        return {trigram: set() for trigram in trigrams}
    # Trigrams are looked up as numbers of 21 bits; longer characters stand in none.
    low = _lowered()[data].astype(np.int32)
    codes = low[:-2] << 14 | low[1:-1] << 7 | low[2:]
    wanted = np.zeros(1 << 21, np.uint8 if len(trigrams) < 256 else np.int32)
    wanted[[ord(t[0]) << 14 | ord(t[1]) << 7 | ord(t[2]) for t in trigrams]] = range(1, len(trigrams) + 1)
    hits = wanted[codes]
    places = np.flatnonzero(hits)
    rows = np.searchsorted(ends[1:] - ends[0], places, "right")
    listed = np.unique(hits[places].astype(np.int64) * len(texts) + rows)
    numbers, rows = listed // len(texts), listed % len(texts)
    cuts = np.searchsorted(numbers, np.arange(1, len(trigrams) + 2))
    return {trigram: set(rows[start:end].tolist()) for trigram, start, end in zip(trigrams, cuts, cuts[1:])}


@lru_cache(maxsize=None)
def _lowered() -> np.ndarray:
    """Every byte as the code of its lower-case character; 0 for those beyond ASCII."""
    return np.array([ord(chr(byte).lower()) if byte < 128 else 0 for byte in range(256)], np.uint8)


def candidates(index: dict[str, set[int]], options: list[frozenset[str]], size: int) -> Iterable[int]:
    """The texts that hold all trigrams of an option; all of them if one asks for none."""
    if not all(options):
        return range(size)
    return sorted(set().union(*(set.intersection(*sorted((index[t] for t in option), key=len)) for option in options)))


# -- from a pattern to its trigrams ------------------------------------------

def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, of which a match holds all of at least one.

    An empty set means that a match need not hold any.
    """
    options: list[frozenset[str]] = [frozenset()]
    for strings in _literals(re._parser.parse(pattern, re.ASCII)):
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            options = list({old | new for old, new in product(options, sets)})
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def _literals(parsed) -> list[set[str]]:
    """The pieces of a pattern between its unknown parts: for each piece the
    lower-case strings it may be."""
    pieces = [{""}]
    for operation, argument in parsed:
        parts = _part(str(operation), argument)
        joined = {a + b for a, b in product(pieces[-1], parts[0])}
        if len(joined) <= MOST_STRINGS:
            pieces[-1] = joined
            pieces += parts[1:]
        else:
            pieces += parts
    return pieces


UNKNOWN = [{""}, {""}]


def _part(operation: str, argument) -> list[set[str]]:
    """The pieces of one element; more than one if something unknown lies between."""
    if operation == "LITERAL":
        return [{chr(argument).lower()}] if argument < 128 else UNKNOWN
    if operation == "AT":
        return [{""}]
    if operation == "IN" and all(str(kind) == "LITERAL" and code < 128 for kind, code in argument):
        return [{chr(code).lower() for _, code in argument}]
    if operation == "SUBPATTERN":
        return _literals(argument[-1])
    if operation == "BRANCH":
        branches = [_literals(branch) for branch in argument[1]]
        if all(len(pieces) == 1 for pieces in branches):
            return [set().union(*(pieces[0] for pieces in branches))]
    if operation in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, repeated = argument
        pieces = _literals(repeated)
        if (least, most) == (0, 1) and len(pieces) == 1:
            return [pieces[0] | {""}]
        if least == most == 1:
            return pieces
        if least:
            # The first and last repetition stand next to what surrounds them.
            return [*pieces, *pieces]
    return UNKNOWN
