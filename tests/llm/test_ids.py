"""Large ids stay exact next to missing ones, and columns may clash with those that jobs add. Rows are made up for the tests."""

import corpus_pipeline
from envseries.llm import benchmark_leaks, simhash

LARGE = 2**60 + 1
QUESTION = "how many apples does the old farmer carry home after the long market day"


def test_leaks_with_clashing_columns(spark):
    rows = [(LARGE, QUESTION, 1, 2), (None, "nothing to see here at all today", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, text_key int").coalesce(1)
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    assert [r["doc_id"] for r in benchmark_leaks.leaks(docs, benchmark).collect()] == [LARGE]
    assert [tuple(r) for r in benchmark_leaks.clean_documents(docs, benchmark).collect()] == rows[1:]


def test_encoding_replaces_columns_of_its_names(spark, odd):
    docs = spark.createDataFrame([(1, "two words", "x", "y")], "doc_id long, text string, ids string, tokens string")
    row = corpus_pipeline.encoding(spark, docs, odd).first()
    assert (row["doc_id"], row["tokens"], row["n_tokens"], len(row["ids"])) == (1, "y", 2, 2)


def test_different_texts_with_one_id_both_stay(spark):
    rows = [(7, "one text of some words here"), (7, "quite another story is told there"), (7, "quite another story is told there")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == rows[:2]
