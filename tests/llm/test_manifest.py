"""Manifests and proofs against plain Python. All rows are made up for the tests."""

import hashlib
import random

import pytest

from envseries.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, text_now string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, place):
    for nodes in tree[:-1]:
        run = nodes[place // 8 * 8:place // 8 * 8 + 8]
        yield run[:place % 8], run[place % 8 + 1:]
        place //= 8


def expected(rows):
    groups = sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))) for g in groups}
    trees = {g: levels([leaf(r[:5]) for r in members[g]]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    for at, group in enumerate(groups):
        for place, row in enumerate(members[group]):
            steps = [*siblings(trees[group], place), *siblings(top, at)]
            folded = leaf((*row[:4], row[5]))
            for before, after in steps:
                folded = digest(*before, folded, *after)
            root = top[-1][0]
            yield (row[0], leaf(row[:5]), trees[group][-1][0], root, digest(*(x for b, a in steps for x in b + a)), folded, folded == root)


@pytest.mark.parametrize("rows,groups", [(1, 1), (8, 1), (9, 2), (700, 11)])
def test_proofs_equal_plain_python(spark, rows, groups):
    draw = random.Random(rows)
    names = [None, "en", "", "é", "Zz", *(f"g{i}" for i in range(20))][:groups]
    table = []
    for i in range(rows):
        text = draw.choice([None, "", "Some text", "é\n漢"])
        now = text if draw.random() < 0.7 or text is None else text + "!"
        table.append((2**60 + i // 2 * 2 if i else None, draw.choice([None, "web"]), names[0 if i < rows / 2 else draw.randrange(groups)],
                      draw.choice([None, i]), text, now, "clash"))
    table += table[-1:]
    df = spark.createDataFrame(table, SCHEMA)
    found = manifest.verified_rows(df, claimed=(*manifest.DOCUMENT_COLUMNS[:-1], "text_now")).collect()
    key = lambda r: (r[0] or 0, *map(str, r[1:]))
    assert sorted(map(tuple, found), key=key) == sorted(expected(table), key=key)


def test_empty_table(spark):
    assert manifest.verified_rows(spark.createDataFrame([], SCHEMA)).count() == 0
