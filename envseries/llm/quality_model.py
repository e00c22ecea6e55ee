"""Text quality learned from few labels, by two classifiers that teach each other.

One classifier sees only the text, the other only what is known about the page: its source,
its stated language and its length. Both start from the labelled documents. In each round
every classifier labels the documents of an unlabelled pool that it is most sure of, for the
other one to learn from. In the end their outputs are calibrated on labelled documents that
neither has seen, and combined into one score.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import codepoints
from envseries.llm.linear import fit_logistic, sigmoid, trigram_features, with_bias
from envseries.llm.storage import prepare_workers

LABELLED_SAMPLE = 3000
POOL_SAMPLE = 3000
ROUNDS = 4
CONFIDENT_SHARE = 0.05
TEXT_DIMENSIONS = 1024
PAGE_DIMENSIONS = 256
#: Documents that score below are poor beyond doubt; most documents are good.
KEEP_SCORE = 0.2
PAGE_COLUMNS = ["source", "lang", "n_chars"]


def page_features(pages: pd.DataFrame) -> np.ndarray:
    """One row for each page: its source, language and order of length, each hashed to one place. Nulls are values too."""
    out = np.zeros((len(pages), PAGE_DIMENSIONS), dtype=np.float32)
    length = np.floor(2 * np.log2(pages["n_chars"].fillna(-1).to_numpy(dtype=np.float64).clip(-1) + 2))
    for name, values in (("source", pages["source"]), ("lang", pages["lang"]), ("length", length.astype(int))):
        slots = [xxhash.xxh32_intdigest(f"{name}={value}".encode("utf-8", "replace")) % PAGE_DIMENSIONS for value in values]
        out[np.arange(len(pages)), slots] += 1
    return out


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and how their margins combine into one."""

    text: np.ndarray
    page: np.ndarray
    text_scale: np.ndarray
    page_scale: np.ndarray
    both: np.ndarray

    def predict(self, text: np.ndarray, page: np.ndarray) -> pd.DataFrame:
        margins = [_scaled(with_bias(text) @ self.text, self.text_scale), _scaled(with_bias(page) @ self.page, self.page_scale)]
        return pd.DataFrame({"text_score": sigmoid(margins[0]), "page_score": sigmoid(margins[1]),
                             "score": sigmoid(with_bias(np.column_stack(margins)) @ self.both)})


def _scaled(margin: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return margin * scale[0] + scale[1]


def _calibration(margins: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Scale and shift that turn margins into log odds."""
    spread = max(float(np.abs(margins).max()), 1e-9)
    scale = fit_logistic(with_bias(margins.reshape(len(good), -1) / spread), good, penalty=1e-3, steps=2000)
    scale[:-1] /= spread
    return scale


def co_train(views: list[np.ndarray], good: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views. ``good`` is 1 or 0 for labelled rows and NaN for the pool; every fifth labelled row calibrates."""
    views = [with_bias(v) for v in views]
    labelled = np.flatnonzero(~np.isnan(good))
    held = labelled[::5]
    taught = [good.copy(), good.copy()]
    for known in taught:
        known[held] = np.nan
    pool = np.flatnonzero(np.isnan(good))
    for turn in range(rounds + 1):
        weights = []
        for view, known in zip(views, taught):
            rows = np.flatnonzero(~np.isnan(known))
            trust = np.where(np.isnan(good[rows]), 0.5, 1.0).astype(np.float32)
            weights.append(fit_logistic(view[rows], known[rows].astype(np.float32), trust, steps=300))
        if turn == rounds:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            open_rows = pool[np.isnan(taught[pupil][pool])]
            order = open_rows[np.argsort(views[teacher][open_rows] @ weights[teacher], kind="stable")]
            share = np.nanmean(good)
            best = int(CONFIDENT_SHARE * len(pool) * share)
            worst = int(CONFIDENT_SHARE * len(pool) * (1 - share))
            taught[pupil][order[:worst]] = 0
            taught[pupil][order[len(order) - best:]] = 1
    margins = [view[held] @ w for view, w in zip(views, weights)]
    scales = [_calibration(m, good[held]) for m in margins]
    both = _calibration(np.column_stack([_scaled(m, s) for m, s in zip(margins, scales)]), good[held])
    return QualityModel(*weights, *scales, both)


def _first_ids(ids: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` different rows, by a hash of their id."""
    return ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toPandas()


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_SAMPLE, pool: int = POOL_SAMPLE) -> QualityModel | None:
    """Fit on at most so many labelled documents and as many others as ``pool``. None unless both labels occur."""
    known = _first_ids(labels.where("quality is not null").select("doc_id", "quality"), labelled).drop_duplicates("doc_id")
    if known["quality"].nunique() < 2:
        return None
    others = _first_ids(docs.select("doc_id"), pool)["doc_id"]
    ids = [int(i) for i in {*known["doc_id"], *others}]

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        rows = trigram_features(texts.fillna("").tolist(), letters_only=False, dimensions=TEXT_DIMENSIONS)
        return pd.Series([row.astype(np.float16).tobytes() for row in rows], dtype=object)
    rows = docs.where(F.col("doc_id").isin(ids)).dropDuplicates(["doc_id"])
    sample = rows.select("doc_id", *PAGE_COLUMNS, features("text").alias("x")).toPandas().sort_values("doc_id", ignore_index=True)
    good = sample["doc_id"].map(known.set_index("doc_id")["quality"]).to_numpy(dtype=np.float64)
    if len(set(good[~np.isnan(good)][::5])) < 2:
        return None
    text = np.frombuffer(b"".join(map(bytes, sample["x"])), dtype=np.float16).reshape(len(sample), -1).astype(np.float32)
    return co_train([text, page_features(sample)], good)


def quality(text: Column, source: Column, lang: Column, n_chars: Column, model: QualityModel | None) -> Column:
    """A struct of both views' scores and the combined one, from 0 (poor) to 1 (good); 0.5 without a model."""
    @F.pandas_udf("text_score double, page_score double, score double")
    def apply(texts: pd.Series, sources: pd.Series, langs: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        pages = pd.DataFrame({"source": sources, "lang": langs, "n_chars": sizes})
        if model is None or not texts:
            return pd.DataFrame(np.full((len(texts), 3), 0.5), columns=["text_score", "page_score", "score"])
        return pd.concat([model.predict(trigram_features(texts[a:b], False, TEXT_DIMENSIONS), page_features(pages[a:b]))
                          for a, b in codepoints.chunks(texts)], ignore_index=True)
    return apply(text, source, lang, n_chars)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document by its text, by its page and by both, and whether it is good enough to keep."""
    prepare_workers(spark)
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = docs.select("doc_id", quality(*(F.col(c) for c in ("text", *PAGE_COLUMNS)), train(docs, labels)).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found.score") >= KEEP_SCORE).alias("kept"))
