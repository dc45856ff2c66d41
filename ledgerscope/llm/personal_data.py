"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby decide about those that numbers alone cannot settle.

Kinds, in the order in which spans of one start are listed: ``email``, ``ip``,
``card`` (Luhn), ``phone``, ``iban`` (ISO 7064 mod 97) and ``ssn`` (a United
States social security number, only next to words that name it).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_rows

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"

# Characters before and after a span in which context words count.
CONTEXT = 60
LEAST_SCORE = 0.5

# Score of a confirmed span before its context is read.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}

# Words that make a kind likelier, and words that make any kind less likely.
FOR = {
    "email": "email e-mail mail contact write",
    "ip": "ip address host server client login",
    "card": "card credit visa mastercard amex payment",
    "phone": "phone telephone tel call mobile fax",
    "iban": "iban account bank transfer",
    "ssn": "ssn social security taxpayer",
}
AGAINST = "example sample dummy placeholder version isbn"

# A maximal run of digits needs no second try from its middle, so the runs are
# possessive and start where no digit precedes: long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[a-z-]+")
_FOR = {kind: frozenset(words.split()) for kind, words in FOR.items()}
_AGAINST = frozenset(AGAINST.split())


def find_personal_data(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``(id, spans)``: the spans of every text, by start and then kind.

    Positions are code points, the end exclusive. Emails, addresses, cards and
    phones that pass their checks always count, whatever their score; the other
    kinds need ``LEAST_SCORE``. A null or empty text has no spans.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    return map_rows(docs.select(id_column, text_column), lambda i, text: (i, find_spans(text)),
                    f"`{id_column}` {id_type}, spans {SPANS_TYPE}")


def find_spans(text: str | None) -> list[dict]:
    text = text or ""
    found = []
    for kind, spans in (("email", _emails(text)), ("ip", _addresses(text)), ("card", _cards(text)),
                        ("phone", _phones(text)), ("iban", _ibans(text)), ("ssn", _matches(_SSN, text))):
        for start, end in spans:
            score = _score(kind, text, start, end)
            if kind in KINDS[:4] or score >= LEAST_SCORE:
                found.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda span: (span["start"], KINDS.index(span["kind"])))


def _matches(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ and domain with the name before it, back to the last email's end."""
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            free = match.end()


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for start, end in _matches(_IP, text):
        parts = (part.lstrip("0") for part in text[start:end].split("."))
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            yield start, end


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for start, end in _matches(_CARD, text):
        if end - start >= 14:
            digits = _NOT_DIGITS.sub("", text[start:end])
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield start, end


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for start, end in _matches(_PHONE, text):
        if 10 <= len(_NOT_DIGITS.sub("", text[start:end])) <= 15:
            yield start, end


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Confirmed numbers; a word after one may look like its last group, so shorter ends are tried too."""
    place = 0
    while match := _IBAN.search(text, place):
        start, end = match.span()
        while end > start:
            number = text[start:end].replace(" ", "")
            if 15 <= len(number) <= 34 and mod97(number):
                yield start, end
                break
            end = text.rfind(" ", start, end)
        # Another number may begin inside what was taken for this one.
        place = max(end, start + 4)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the check digits of a bank account number are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _score(kind: str, text: str, start: int, end: int) -> float:
    around = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
    words = set(_WORD.findall(around.lower()))
    score = PRIOR[kind] + 0.3 * bool(words & _FOR[kind]) - 0.3 * bool(words & _AGAINST)
    return round(min(1.0, max(0.0, score)), 2)
