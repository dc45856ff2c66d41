"""Quality rules: repetition and length limits, and the divergence of a text's
character classes and common words from those of its language.

The divergence is the Jensen-Shannon distance to a reference, in bits squared
off (0 for equal distributions, 1 for disjoint ones). Short texts scatter
around their reference, so the accepted divergence falls with the length: that of
the words is what a random sample of as many words would show. Texts under
``MIN_WORDS`` words are not judged by it.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import filter_rows, map_rows

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The divergence is judged from this many words on.
MIN_WORDS = 50

# Divergences that every text may have. Two kinds of prose differ by up to 0.01 in their
# characters, and news, with more names and figures, by up to 0.02 from both.
# Passages of 75 words from manuals reach 0.12 in their words.
CLASS_DIVERGENCE = 0.04
WORD_DIVERGENCE = 0.12

# The standard deviations by which a short text may exceed the mean of random samples of its length.
# Words of real texts come in clusters: 99 of 100 passages of 50 or 75 words from English manual pages stay within 6.
SAMPLE_DEVIATIONS = 6

# Shares of the characters: small and uncased letters, capitals, digits, white space, punctuation,
# other symbols. First in articles of the Universal Declaration of Human Rights, then in the manual
# pages of a Linux system; a text is compared with the closer one.
CLASS_SHARES = {
    "en": ((0.7983, 0.0099, 0.0041, 0.1652, 0.0226, 0.0), (0.7526, 0.0285, 0.0115, 0.1641, 0.0380, 0.0053)),
    "fr": ((0.7900, 0.0093, 0.0035, 0.1704, 0.0268, 0.0), (0.7721, 0.0215, 0.0064, 0.1563, 0.0399, 0.0039)),
    "de": ((0.7816, 0.0527, 0.0043, 0.1402, 0.0211, 0.0), (0.7670, 0.0505, 0.0056, 0.1349, 0.0386, 0.0034)),
    "es": ((0.8020, 0.0089, 0.0042, 0.1628, 0.0221, 0.0), (0.7739, 0.0220, 0.0065, 0.1561, 0.0359, 0.0056)),
}

# Common words with their mean shares of all words in the same texts, in percent.
WORD_SHARES = {
    "en": {"the": 6.8, "and": 4.2, "of": 4.0, "to": 2.5, "in": 2.4, "or": 2.2, "a": 2.0, "is": 1.9, "be": 1.4,
           "all": 0.8, "are": 0.7, "as": 0.7, "this": 0.7, "which": 0.7, "for": 0.7, "no": 0.6, "with": 0.6,
           "by": 0.5, "it": 0.5, "an": 0.5},
    "fr": {"de": 7.3, "la": 4.0, "et": 3.6, "les": 2.3, "le": 1.6, "à": 1.6, "en": 1.5, "des": 1.3, "ou": 1.2,
           "que": 1.0, "dans": 1.0, "un": 0.9, "a": 0.8, "par": 0.7, "sont": 0.7, "du": 0.7, "qui": 0.6, "ne": 0.6,
           "soit": 0.6, "sera": 0.4},
    "de": {"und": 4.8, "der": 4.2, "die": 3.2, "in": 2.1, "oder": 2.0, "das": 1.2, "auf": 1.0, "von": 1.0,
           "mit": 0.9, "sind": 0.8, "da": 0.7, "zu": 0.7, "sie": 0.7, "einer": 0.6, "ein": 0.6, "bei": 0.5,
           "des": 0.5, "darf": 0.5, "würde": 0.4, "im": 0.4},
    "es": {"de": 6.7, "la": 4.6, "y": 3.0, "el": 2.4, "a": 2.3, "los": 2.2, "en": 2.1, "que": 1.7, "o": 1.4,
           "se": 1.0, "para": 1.0, "un": 1.0, "con": 0.8, "del": 0.8, "por": 0.7, "como": 0.6, "e": 0.6, "otra": 0.4,
           "sus": 0.4, "están": 0.4},
}

MEASURES_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                   "n_repeat_words long, class_divergence double, word_divergence double, "
                   "base_failed boolean, kept boolean")


@dataclass(frozen=True)
class Measures:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    class_divergence: float | None
    word_divergence: float | None
    base_failed: bool
    kept: bool


def quality_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     lang_column: str = "lang") -> DataFrame:
    """One row per document: its id, the measures and the verdict ``kept``.

    ``base_failed`` is true under 20 words, or where over 30 % of the words lie
    in 8-word windows that occur again in the text. A null text counts as
    empty and fails. Documents in a language without reference pass the
    divergence test; a null language is judged by its closest reference.
    """
    def measured(doc_id, text, lang):
        return (doc_id, *vars(measure(text, lang)).values())

    id_type = docs.schema[id_column].dataType.simpleString()
    return map_rows(docs.select(id_column, text_column, lang_column), measured,
                    f"`{id_column}` {id_type}, {MEASURES_SCHEMA}")


def keep_good_documents(docs: DataFrame, text_column: str = "text",
                        lang_column: str = "lang") -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return filter_rows(docs, [text_column, lang_column],
                       lambda text, lang: measure(text, lang).kept)


def measure(text: str | None, lang: str | None) -> Measures:
    text = text or ""
    encoded = text.encode()
    words = encoded.split()  # splits at WHITE_SPACE exactly
    n = len(words)
    repeated = count_repeated_words(words)
    base_failed = n < 20 or 100 * repeated > 30 * n
    class_gap = word_gap = None
    if n >= MIN_WORDS:
        class_gap, word_gap, closest = _divergences(text, encoded, n, lang)
    strange = class_gap is not None and (
        class_gap > max(CLASS_DIVERGENCE, 4 / n)
        or word_gap > WORD_DIVERGENCE and word_gap > sampled_word_divergence(closest, n))
    return Measures(
        n_words=n,
        word_chars=len(text) - sum(map(text.count, WHITE_SPACE)),
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=_count_repeated_lines(text),
        n_repeat_words=repeated,
        class_divergence=class_gap,
        word_divergence=word_gap,
        base_failed=base_failed,
        kept=not (base_failed or strange),
    )


def _count_repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def count_repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by windows that occur at least twice, the first included.

    Windows are compared by a sum of word hashes first; only those whose sum
    repeats are compared word by word, so the count is exact.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for k in range(window):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(sums, kind="stable")
    ordered = sums[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    suspects = order[np.concatenate((same, [False])) | np.concatenate(([False], same))].tolist()
    texts = [tuple(words[i:i + window]) for i in suspects]
    found = Counter(texts)
    starts = np.array([i for i, t in zip(suspects, texts) if found[t] > 1], np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


@functools.cache
def _class_table() -> np.ndarray:
    """The character class (a place in the tuples of CLASS_SHARES) of every code point."""
    def of(code: int) -> int:
        kind = unicodedata.category(chr(code))
        if kind in ("Lu", "Lt"):
            return 1
        if kind[0] in "LM":
            return 0
        if kind[0] == "N":
            return 2
        if kind[0] in "ZC":
            return 3
        return 4 if kind in ("Pd", "Ps", "Pe", "Pi", "Pf") or chr(code) in ".,;:!?'\"" else 5

    return np.fromiter(map(of, range(0x110000)), np.uint8, 0x110000)


@functools.cache
def _references() -> dict[str, tuple[list[np.ndarray], dict[bytes, int], np.ndarray]]:
    """Per language: class shares of each kind of prose, the place of each common word, word shares."""
    found = {}
    for lang, shares in WORD_SHARES.items():
        words = np.array([*shares.values(), 100 - sum(shares.values())]) / 100
        classes = [np.array(kind) / sum(kind) for kind in CLASS_SHARES[lang]]
        places = {word.encode(): i for i, word in enumerate(shares)}
        found[lang] = (classes, places, words)
    return found


def _divergences(text: str, encoded: bytes, n_words: int,
                 lang: str | None) -> tuple[float | None, float | None, str | None]:
    """The divergences of the classes and words, and the language they refer to."""
    references = _references()
    if lang is not None and lang not in references:
        return None, None, None
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.bincount(_class_table()[codes], minlength=6) / len(codes)
    counts = Counter(encoded.lower().split())

    def gaps(name):
        kinds, places, word_shares = references[name]
        common = np.array([counts.get(word, 0) for word in places])
        words = np.append(common, n_words - common.sum()) / n_words
        return min(divergence(classes, kind) for kind in kinds), divergence(words, word_shares), name

    if lang is not None:
        return gaps(lang)
    return min(map(gaps, references), key=lambda found: found[0] + found[1])


@functools.cache
def _sampled_word_divergence(lang: str, n_words: int) -> float:
    shares = _references()[lang][2][:, None]
    k = np.arange(n_words + 1)
    ways = np.array([math.lgamma(n_words + 1) - math.lgamma(i + 1) - math.lgamma(n_words - i + 1) for i in k])
    chances = np.exp(ways + k * np.log(shares) + (n_words - k) * np.log1p(-shares))
    found = k / n_words
    middle = (found + shares) / 2
    gaps = (found * np.log2(np.maximum(found, 1e-300) / middle) + shares * np.log2(shares / middle)) / 2
    means = (chances * gaps).sum(axis=1)
    variances = (chances * gaps ** 2).sum(axis=1) - means ** 2
    return float(means.sum() + SAMPLE_DEVIATIONS * math.sqrt(variances.sum()))


def sampled_word_divergence(lang: str, n_words: int) -> float:
    """The word divergence that random samples of ``n_words`` words hardly exceed.

    It falls with the length; from 200 words on, that of 200 is returned, which is
    far under ``WORD_DIVERGENCE``.
    """
    return _sampled_word_divergence(lang, min(n_words, 200))


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon divergence in bits (the square of the distance)."""
    middle = (p + q) / 2

    def entropy_gap(a):
        some = a > 0
        return float(np.sum(a[some] * np.log2(a[some] / middle[some])))

    return (entropy_gap(p) + entropy_gap(q)) / 2
