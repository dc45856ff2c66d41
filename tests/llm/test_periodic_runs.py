"""Periodic runs against a version that compares every word with every period."""

import random

import numpy as np

from ledgerscope.llm.periodic_runs import common_length, find_periodic_runs, grammar, runs_of


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            run = words[start:end]
            if len(run) >= max(24, 3 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, q, end - start))
            start = end - q + 1
    return sorted(found)


def made_up_words(rng, longest=150):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(longest))]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(longest), rng.randrange(1, 20)
        for i in range(start + period, min(len(words), start + rng.randrange(20, 90))):
            words[i] = words[i - period]
    return words


def test_all_runs_of_texts_that_share_a_batch(spark):
    rng = random.Random(1)
    texts = [made_up_words(rng) for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(map(str, words))) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    assert sum(len(r.runs) for r in found.values()) > 100
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs
        dropped = {place for start, period, length in runs for place in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(str(word) for place, word in enumerate(words) if place not in dropped)


def test_common_lengths_in_both_directions():
    rng = random.Random(2)
    sequence = np.array([9, *made_up_words(rng), 7, *made_up_words(rng), 8], np.int64)
    levels = list(grammar(sequence))
    x, y = np.triu_indices(len(sequence), 1)
    for forward, step in ((True, 1), (False, -1)):
        for a, b, length in zip(x.tolist(), y.tolist(), common_length(levels, x, y, forward).tolist()):
            same = 0
            while sequence[a + step * same] == sequence[b + step * same]:
                same += 1
            assert length == same


def test_odd_texts(spark):
    # Made up; the last column clashes with one of the result.
    rows = [(1, None, "x"), (1, None, "x"), (2, "", None), (None, " \t\n", "x"), (3, "a\x85b " * 40_000, "x"), (4, "long" * 90_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, find_periodic_runs(docs).collect()), key=str)
    assert [(i, len(runs), text) for i, runs, text in found] == [
        (1, 0, ""), (1, 0, ""), (2, 0, ""), (3, 1, "a\x85b"), (4, 0, "long" * 90_000), (None, 0, "")]
    assert found[3][1][0] == (0, 40_000, 1)
    assert find_periodic_runs(docs.limit(0)).count() == 0
    assert runs_of(np.array([0, 1]), 0).shape == (0, 3)
