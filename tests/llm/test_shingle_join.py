"""Groups of similar documents against a comparison of all pairs. All texts are made up for the tests."""

import itertools
import random

import pytest

from envseries.llm import shingle_join


def all_pairs(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        return x if root[x] == x else find(root[x])
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(doc_id, len(found), find(doc_id)) for doc_id, found in sets.items()}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words) + 1)
        words[at:at + draw.randint(0, 1)] = [f"w{draw.randrange(400)}"] * draw.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("options", [{}, {"frequent": 3, "part": 5}])
def test_groups_equal_all_pairs(spark, options):
    draw = random.Random(9)
    texts = [None, "", " \n", "A b", "a B", "É", "é"]
    for size in (1, 3, 6, 8, 12, 40, 70, 130, 250, 600):
        words = [f"w{draw.randrange(400)}" for _ in range(size)]
        texts += [edited(draw, words, draw.choice([0, 0, 1, 2, 3, size // 45, size // 30])) for _ in range(16)]
        texts += [edited(draw, words[:size // 2], size // 8) for _ in range(5)]
    rows = [(2**60 + i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in shingle_join.similar_documents(docs, **options).collect()} == all_pairs(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = "one of some words that a text must have"
    rows = [(7, text, 1), (7, text, 1), (None, text, 1), (3, text.upper(), 1), (None, "alone", 1), (9, None, 1)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, class int")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(7, 6, 3), (7, 6, 3), (None, 6, 3), (3, 6, 3), (None, 1, None), (9, 0, 9)], key=str)
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_sets_of_possible_pairs_are_shuffled(spark):
    sets = spark.createDataFrame([(k, [k // 2, 5]) for k in range(-4, 400)], "class long, shingles array<long>")
    pairs = spark.createDataFrame([(-4, -3), (10, 11), (20, 30)], "a long, b long")
    found = shingle_join._similar(pairs, sets, 85)
    assert {tuple(r) for r in found.collect()} == {(-4, -3), (10, 11)}
    # From the scan upwards: sets are filtered before they are dealt out by class.
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [at for at, line in enumerate(plan) if "shingles" in line and "Scan" in line]
    dealt = [max(k for k in range(at) if "Exchange" in plan[k]) for at in scans]
    assert scans and all(any("among(class" in line for line in plan[k:at]) for k, at in zip(dealt, scans))
