"""Quality rules from what a public tokenizer makes of a text.

Ordinary prose costs a tokenizer few tokens. Markup, encoded data, broken encodings and
filler cost many, or repeat a handful. For every text the job measures letters and digits per
token, the share of tokens that are parts of a character (byte fallback) and the entropy of
the tokens, and compares them with bands for the text's language, or for its script where the
language has no band or is unknown. Plain counts of words, signs,
repeated lines and repeated word windows come with them and reject texts of their own.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import codepoints
from envseries.llm.byte_bpe import codec, ranks_path
from envseries.llm.storage import prepare_workers

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


@dataclasses.dataclass(frozen=True)
class Band:
    """What a text of one language or script may measure. Characters are letters and digits. Entropy is in bits, relative to the most that so many tokens can have."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback: float
    least_entropy: float


#: First codepoint of each range of scripts; texts count as the script of most of their letters.
SCRIPT_RANGES = [(0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x590, "semitic"),
                 (0x860, "indic"), (0x0E00, "other"), (0x2E80, "east_asian"), (0xFB00, "other"), (0x20000, "east_asian"),
                 (0x32000, "other")]
BANDS = {
    "en": Band(1.7, 9.0, 0.15, 0.35),
    "de": Band(1.55, 9.0, 0.20, 0.35),
    "latin": Band(1.4, 9.0, 0.30, 0.35),
    "greek": Band(0.5, 6.0, 0.95, 0.25),
    "cyrillic": Band(0.5, 6.0, 0.95, 0.25),
    "semitic": Band(0.4, 6.0, 0.98, 0.25),
    "indic": Band(0.2, 6.0, 1.0, 0.20),
    "east_asian": Band(0.2, 4.0, 1.0, 0.20),
    "other": Band(0.2, 9.0, 1.0, 0.20),
}
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, script string, chars_per_token double, fallback_share double, token_entropy double")


def repeated_words(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many words of each text lie in a 3-word window that occurs twice or more in it."""
    at, run = codepoints.windows(hashes, owner, 3)
    _, group, count = np.unique(run ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                return_inverse=True, return_counts=True)
    again = at[count[group] > 1]
    hit = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        hit[again + k] = True
    return np.bincount(owner[hit], minlength=texts)


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def scripts(points: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The script of most letters of each text; texts without letters count as latin."""
    names = list(dict.fromkeys(name for _, name in SCRIPT_RANGES))
    owner = owner.astype(np.int64)
    first = np.array([start for start, _ in SCRIPT_RANGES])
    to_name = np.array([names.index(name) for _, name in SCRIPT_RANGES])
    letter = codepoints.class_table()[points] == codepoints.LETTER
    high = letter & (points >= first[1])
    counts = np.zeros((texts, len(names)), dtype=np.int64)
    counts[:, 0] = np.bincount(owner[letter & ~high], minlength=texts)
    other = to_name[np.searchsorted(first, points[high], side="right") - 1]
    counts += np.bincount(owner[high] * len(names) + other, minlength=texts * len(names)).reshape(texts, -1)
    return np.array(names, dtype=object)[counts.argmax(axis=1)]


def measured(texts: list[str], path: str) -> pd.DataFrame:
    """All counts and measures of some texts."""
    n = len(texts)
    whole, points, ends = codepoints.joined(texts)
    del whole
    owner, lengths, hashes = codepoints.words(points, ends)
    size = np.diff(ends, prepend=-1)
    place = np.repeat(np.arange(n), size)
    symbol = np.isin(np.arange(128), [ord(c) for c in SYMBOLS])
    marks = np.flatnonzero(points < 128)
    marks = marks[symbol[points[marks]]]
    ids, token_ends, _ = codec(path).encode(texts)
    tokens = np.diff(token_ends, prepend=0)
    token_owner = np.repeat(np.arange(n), tokens)
    pairs, counts = np.unique(token_owner * len(codec(path).tokens) + ids, return_counts=True)
    bits = np.bincount(pairs // len(codec(path).tokens), counts * np.log2(counts), minlength=n)
    total = np.maximum(tokens, 1)
    spelled = codepoints.class_table()[points] <= codepoints.NUMBER
    partial = np.bincount(token_owner, codec(path).is_partial[ids], minlength=n)
    return pd.DataFrame({
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": np.bincount(owner, lengths, minlength=n).astype(np.int64),
        "n_symbols": np.bincount(place[marks], minlength=n),
        "n_dup_lines": [repeated_lines(t) for t in texts],
        "n_repeat_words": repeated_words(hashes, owner, n),
        "script": scripts(points, place, n),
        "chars_per_token": np.bincount(place[spelled], minlength=n) / total,
        "fallback_share": partial / total,
        "token_entropy": (np.log2(total) - bits / total) / np.maximum(np.log2(total), 1),
    })


def verdicts(rows: pd.DataFrame, langs: pd.Series, bands: dict[str, Band]) -> pd.DataFrame:
    """Add whether the plain rules reject a text, and whether it is kept after the bands as well."""
    band = pd.DataFrame([dataclasses.astuple(bands.get(lang) or bands.get(script) or bands["other"])
                         for lang, script in zip(langs, rows["script"])], columns=[f.name for f in dataclasses.fields(Band)], index=rows.index)
    failed = (rows.n_words < MIN_WORDS) | (100 * rows.n_repeat_words > MAX_REPEATED_PERCENT * rows.n_words)
    inside = (rows.chars_per_token.between(band.least_chars_per_token, band.most_chars_per_token)
              & (rows.fallback_share <= band.most_fallback) & (rows.token_entropy >= band.least_entropy))
    return rows.assign(base_failed=failed, kept=~failed & inside)


def rules(text: Column, lang: Column, path: str, bands: dict[str, Band] = BANDS) -> Column:
    """A struct column of all counts, measures and verdicts of a text.

    Null counts as the empty text, which is rejected. The language may be null.
    """
    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def apply(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        parts = [measured(texts[a:b], path) for a, b in codepoints.chunks(texts)]
        if not parts:
            return pd.DataFrame({name: [] for name in names})
        return verdicts(pd.concat(parts, ignore_index=True), langs, bands)[names]
    return apply(text, lang)


def kept_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    prepare_workers(docs.sparkSession)
    verdict = rules(F.col("text"), F.col("lang"), ranks_path(tokenizer_dir))
    return docs.select(F.struct("*").alias("doc"), verdict.alias("rule")).where("rule.kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, tokenizer measures and the verdict for every document; one row for each input row."""
    prepare_workers(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", rules(F.col("text"), F.col("lang"), ranks_path(tokenizer_dir)).alias("rule")).select("doc_id", "rule.*")
