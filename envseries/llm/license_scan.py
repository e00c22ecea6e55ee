"""Licence notices in texts, found by their rarest words.

Each template has a phrase that must be there, and words around it. Of a template's phrase,
only the word that fewest documents hold is looked up in a text; where it stands gives the
place of the whole template. The other words are then compared at their relative positions,
and the phrase is verified word for word. All of it runs as column expressions.
"""

from __future__ import annotations

import dataclasses
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_MATCH = 0.5


@dataclasses.dataclass(frozen=True)
class Template:
    """A notice in lower case, the part of it that must stand word for word, and the licence it names."""

    label: str
    phrase: str
    text: str
    base: bool = False


#: Names of licences, and the openings of common notices.
TEMPLATES = [
    Template("mit", "mit license", "mit license", base=True),
    Template("apache", "apache license", "apache license", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "apache license version 2 0", "licensed under the apache license version 2 0 the license"),
    Template("gpl", "gnu general public license", "under the terms of the gnu general public license as published by"),
    Template("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    Template("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("bsd", "bsd license", "bsd license"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Template("epl", "eclipse public license", "under the terms of the eclipse public license"),
    Template("isc", "permission to use copy modify and or distribute this software",
             "permission to use copy modify and or distribute this software for any purpose"),
    Template("unlicense", "free and unencumbered software released into the public domain",
             "this is free and unencumbered software released into the public domain"),
    Template("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Template("cc0", "cc0 1 0 universal", "cc0 1 0 universal public domain dedication"),
    Template("creative-commons", "creative commons attribution", "creative commons attribution 4 0 international license"),
]


def words_of(text: Column) -> Column:
    """The words of a text: digits, A-Z in lower case and everything beyond ASCII. Null has none."""
    # The only two other characters whose lower case is within ASCII stay words of their own kind.
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("é")), F.lit("İ"), F.lit("é"))
    return F.array_remove(F.split(F.lower(kept), SEPARATORS), "")


def document_frequencies(docs: DataFrame, templates: list[Template] = TEMPLATES) -> dict[str, int]:
    """In how many documents each word of the templates' phrases occurs; one entry a word at most."""
    vocabulary = sorted({word for t in templates for word in t.phrase.split()})
    held = F.explode(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word")
    return {word: 0 for word in vocabulary} | {r["word"]: r["count"] for r in docs.select(held).groupBy("word").count().collect()}


def _posting(template: Template, frequency: dict[str, int]) -> Column:
    """Where the rarest word of a template's phrase stands in it, what must surround it, and what each word weighs."""
    phrase, text = template.phrase.split(), template.text.split()
    key = min(range(len(phrase)), key=lambda i: (frequency[phrase[i]], phrase.count(phrase[i]), i))
    offset = next(i for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
    most = max(frequency.values()) + 2
    weights = [math.log(most / (frequency.get(word, most - 2) + 1)) for word in text]
    total = sum(weights)
    return F.struct(
        F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), F.lit(phrase[key]).alias("key"),
        F.lit(key).alias("key_at"), F.array(*map(F.lit, phrase)).alias("phrase"),
        F.array(*[F.struct(F.lit(word).alias("word"), F.lit(i - offset).alias("at"), F.lit(weight / total).alias("weight"))
                  for i, (word, weight) in enumerate(zip(text, weights))]).alias("around"))


def notices(text: Column, frequency: dict[str, int], templates: list[Template] = TEMPLATES) -> Column:
    """A one-element array with the number of words and every verified notice: label, base, start word and match from 0 to 1."""
    postings = F.array(*[_posting(t, frequency) for t in templates])
    keys = sorted({min(t.phrase.split(), key=lambda w: (frequency[w], t.phrase.split().count(w), t.phrase.split().index(w)))
                   for t in templates})

    def placed(words: Column, hit: Column, posting: Column) -> Column:
        start = hit["at"] - posting["key_at"]
        match = F.aggregate(posting["around"], F.lit(0.0), lambda total, w: total + F.when(
            (start + w["at"] >= 0) & (F.get(words, start + w["at"]) == w["word"]), w["weight"]).otherwise(0.0))
        verified = (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(posting["phrase"])) == posting["phrase"])
        return F.when(verified, F.struct(posting["label"].alias("label"), posting["base"].alias("base"),
                                         start.alias("start"), match.alias("match")))

    def scanned(words: Column) -> Column:
        marked = F.transform(words, lambda word, at: F.when(word.isin(keys), F.struct(at.alias("at"), word.alias("word"))))
        found = F.flatten(F.transform(F.array_compact(marked), lambda hit: F.transform(
            F.filter(postings, lambda p: p["key"] == hit["word"]), lambda p: placed(words, hit, p))))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.filter(F.array_compact(found), lambda n: n["match"] >= MIN_MATCH).alias("found"))
    return F.transform(F.array(words_of(text)), scanned)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, where the first and last plain name stands, and how fully the best notice matches.

    Texts without words have no labels, null places and the score zero.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", F.inline(notices(F.col("text"), document_frequencies(docs))))
    found = found.withColumn("plain", F.filter("found", lambda n: n["base"]))
    listed = lambda name: F.array_join(F.array_sort(F.array_distinct(F.col(f"{name}.label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min("plain.start").cast("long").alias("first_word"), F.array_max("plain.start").cast("long").alias("last_word"),
        listed("plain").alias("base_labels"), listed("found").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("found.match"), F.lit(0.0))).alias("score"))
