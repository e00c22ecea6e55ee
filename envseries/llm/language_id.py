"""Language of a text in two steps: its language family, then the language within it.

Telling families apart is easy and needs one linear support vector machine for each. Related
languages are told apart by machines trained on one pair of them at a time.
"""

from __future__ import annotations

import dataclasses
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import codepoints
from envseries.llm.linear import fit_svm, sigmoid, trigram_features, with_bias
from envseries.llm.storage import prepare_workers

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 800
MARGIN_SCALE = 4
#: Families of languages that are easily mistaken for each other; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "pt", "it", "ca", "gl", "ro"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
}


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Weights of the family machines, and of one machine for each pair of languages in a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language and a score from 0 to 1 of every text; ``und`` and 0 for texts without letters."""
        x = with_bias(trigram_features(texts, letters_only=True))
        margins = x @ self.family_weights.T
        family = margins.argmax(axis=1)
        names = np.full(len(texts), UNKNOWN, dtype=object)
        scores = sigmoid(MARGIN_SCALE * margins.max(axis=1))
        for number, languages in enumerate(self.families):
            rows = np.flatnonzero(family == number)
            votes = np.zeros((len(rows), len(languages)))
            for (i, one), (j, other) in itertools.combinations(enumerate(languages), 2):
                chance = sigmoid(MARGIN_SCALE * (x[rows] @ self.pair_weights[one, other]))
                votes[:, i] += chance
                votes[:, j] += 1 - chance
            names[rows] = np.array(languages, dtype=object)[votes.argmax(axis=1)]
            if len(languages) > 1:
                scores[rows] *= votes.max(axis=1) / (len(languages) - 1)
        blank = [row for row in np.flatnonzero(~x[:, :-1].any(axis=1)) if not has_letter(texts[row])]
        names[blank], scores[blank] = UNKNOWN, 0
        return names.tolist(), scores


def has_letter(text: str) -> bool:
    return any(codepoints.class_table()[ord(c)] == codepoints.LETTER for c in text)


def fit(features: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Train all machines on one feature row and one language for each sampled text."""
    known, x = sorted(set(languages)), with_bias(features)
    named = {lang: family for family, members in FAMILIES.items() for lang in members}
    groups = [list(g) for _, g in itertools.groupby(sorted(known, key=lambda lang: (named.get(lang, lang), lang)),
                                                    key=lambda lang: named.get(lang, lang))]
    family_weights = np.array([fit_svm(x, np.isin(languages, group)) for group in groups])
    pairs = {}
    for group in groups:
        for one, other in itertools.combinations(group, 2):
            rows = np.isin(languages, [one, other])
            pairs[one, other] = fit_svm(x[rows], languages[rows] == one)
    return LanguageModel(groups, family_weights, pairs)


def sampled_texts(labelled: DataFrame, per_language: int) -> DataFrame | None:
    """At most about ``per_language`` different texts of each language, chosen by a hash of the text. None without any row.

    Copies of a text count once, so that a large group of them can't fill the sample.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    different = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    counts = {row["lang"]: row["texts"] for row in different.collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    return labelled.where(place < share[F.col("lang")]).distinct()


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a sample of at most about ``per_language`` texts of each language.

    ``labelled`` has columns ``text`` and ``lang``. Rows that lack either teach nothing. None without any row.
    """
    texts = sampled_texts(labelled, per_language)
    if texts is None:
        return None

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        rows = trigram_features(texts.tolist(), letters_only=True)
        return pd.Series([row.astype(np.float16).tobytes() for row in rows], dtype=object)
    sample = texts.select("lang", features("text").alias("x")).toPandas()
    if sample.empty:
        return None
    x = np.frombuffer(b"".join(map(bytes, sample["x"])), dtype=np.float16).reshape(len(sample), -1).astype(np.float32)
    return fit(x, sample["lang"].to_numpy(dtype=object))


def language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of the predicted language and its score; ``und`` for a null text or one without letters."""
    @F.pandas_udf("lang_pred string, score double")
    def apply(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        if model is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
        parts = [model.predict(texts[a:b]) for a, b in codepoints.chunks(texts)]
        return pd.DataFrame({"lang_pred": [name for names, _ in parts for name in names],
                             "score": [float(s) for _, scores in parts for s in scores]})
    return apply(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the fifth of them marked ``held_out``."""
    prepare_workers(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
