"""Runs of repeated words against a plain search. All texts are made up for the tests."""

import random

import numpy as np

from envseries.llm import word_runs


def plain_runs(words):
    """Start, length and period of every run, by trying each period from the smallest on."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at + q - start >= max(6, 4 * q):
                found.setdefault((start, at + q), q)
            at += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def some_words(draw):
    kinds, size = draw.choice([1, 2, 3, 5, 20]), draw.choice([0, 1, 2, 5, 7, 20, 60, 150])
    words = [draw.randrange(kinds) for _ in range(size)]
    if size and draw.random() < 0.6:
        first = draw.randrange(size)
        period = 1 + (size - first) // draw.randint(3, 12)
        words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        words[draw.randrange(size)] = draw.randrange(kinds)
    return words


def test_runs_equal_a_plain_search():
    draw = random.Random(4)
    for _ in range(400):
        texts = [some_words(draw) for _ in range(draw.randint(1, 6))]
        sizes = np.array([len(t) for t in texts])
        found = zip(*(x.tolist() for x in word_runs.find_runs(np.array(sum(texts, []), dtype=np.int64), sizes)))
        offsets = np.cumsum(sizes) - sizes
        assert sorted(found) == sorted((s + at, n, q) for t, at in zip(texts, offsets.tolist()) for s, n, q in plain_runs(t))


def test_rows(spark):
    long = "x y " * 200_000 + "end"
    rows = [(1, "so it  goes\non " * 5 + "home"), (2, "no no no no no"), (2, "no no no no no no"), (None, None), (2**60 + 1, ""), (5, long)]
    found = word_runs.word_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found]
    assert got == [(1, [(0, 20, 4)], "so it goes on home"), (2, [], "no no no no no"), (2, [(0, 6, 1)], "no"), (None, [], ""),
                   (2**60 + 1, [], ""), (5, [(0, 400_000, 2)], "x y end")]
    assert word_runs.word_runs(spark.createDataFrame([], "doc_id string, text string, runs int")).count() == 0
