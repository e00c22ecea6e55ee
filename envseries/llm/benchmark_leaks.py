"""Benchmark questions in training documents, re-parameterised ones included.

Texts are brought to templates: numbers, units after them and names inside a sentence become
typed placeholders. Windows of template words are joined by hash. A question asked with other
numbers or names has the same windows; it counts if every placeholder of the question was
replaced in the same way throughout. As names are told by their capitals, a second set of windows
takes them as plain words, which finds copies in other case. Before the join, documents look their windows up in a
bitmap of fixed size that holds the benchmark's hashes, so only likely ones are shuffled.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import codepoints
from envseries.llm.storage import prepare_workers

WINDOW = 5
MIN_SHARE = 0.8
MIN_LITERALS = 3
BITMAP_BITS = 1 << 22
CACHED_WORDS = 150_000
LITERAL, NUMBER, UNIT, CAPITAL = range(4)
SENTENCE_END = 4
UNITS = frozenset(("km m cm mm mi ft in kg g mg lb oz l ml h hr hrs hour hours min minute minutes s sec second seconds day days "
         "week weeks month months year years % percent $ € £ dollar dollars euro euros cent cents mph km/h m/s °c °f "
         "miles metres meters kilometres kilometers grams kilograms litres liters degrees").split())
ENDS = frozenset(".!?")
DIGIT = re.compile(r"\d").search
EDGES = ".,;:!?\"'()[]{}«»“”„‘’…*#&|<>_~`"


class _Words(dict):
    """Each word as one number: a hash of its plain form above four bits, which say what kind of word it is."""

    def __missing__(self, word: str) -> int:
        plain = word.strip(EDGES)
        lower = plain.lower()
        kind = (NUMBER if not plain.isalpha() and DIGIT(plain) else UNIT if lower in UNITS or word in UNITS
                else CAPITAL if plain[:1].isupper() else LITERAL)
        ends = SENTENCE_END if word.rstrip("\"')]»”’")[-1:] in ENDS else 0
        self[word] = code = xxhash.xxh64_intdigest(lower.encode("utf-8", "replace")) & ~15 | kind | ends
        return code


_words = _Words()


def template(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts: which text, hash of the word in lower case, its kind, whether it is a number or unit, or a name."""
    if len(_words) > CACHED_WORDS:
        _words.clear()
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = np.fromiter(map(_words.__getitem__, itertools.chain.from_iterable(split)), dtype=np.uint64, count=int(sizes.sum()))
    kind, own = (codes & np.uint64(3)).astype(np.int8), codes >> np.uint64(4)
    before = np.concatenate([[SENTENCE_END], codes[:-1].astype(np.int64) & SENTENCE_END]).astype(bool)[:len(codes)]
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[:len(codes)]
    after_number = np.concatenate([[False], kind[:-1] == NUMBER])[:len(codes)] & ~first
    name = (kind == CAPITAL) & ~before & ~first
    return owner, own, kind, (kind == NUMBER) | (kind == UNIT) & after_number, name


def template_windows(texts: list[str], bitmap: np.ndarray | None = None) -> pd.DataFrame:
    """Windows with enough literal words: row of the text, place in it, hash, and the words in its slots.

    Each place has a window with names as slots (``named``) and one with names as plain words. With a bitmap, only
    windows whose hash it holds.
    """
    owner, own, kind, amount, name = template(texts)
    return pd.concat([_slot_windows(owner, own, kind, slot, bitmap).assign(named=named)
                      for named, slot in ((True, amount | name), (False, amount))], ignore_index=True)


def _slot_windows(owner: np.ndarray, own: np.ndarray, kind: np.ndarray, slot: np.ndarray, bitmap: np.ndarray | None) -> pd.DataFrame:
    shape = np.where(slot, kind.astype(np.uint64) + np.uint64(1), own + np.uint64(16))
    at, run = codepoints.windows(shape, owner, WINDOW)
    before = np.concatenate([[0], np.cumsum(slot)])
    wanted = before[at + WINDOW] - before[at] <= WINDOW - MIN_LITERALS
    if bitmap is not None:
        bit = run % np.uint64(BITMAP_BITS)
        wanted &= bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
    at, run = at[wanted], run[wanted]
    slots, bounds = own[slot].view(np.int64), zip(before[at].tolist(), before[at + WINDOW].tolist())
    return pd.DataFrame({"text": owner[at], "place": (at - np.searchsorted(owner, owner[at])).astype(np.int32),
                         "window": run.view(np.int64), "slots": pd.Series([slots[i:j] for i, j in bounds], dtype=object)})


def _windows(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """The windows of a frame whose last column is ``text``, with its other columns.

    These travel as text, since pandas would round large numbers next to a null.
    """
    ids = texts.columns[:-1]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["text"].fillna("").tolist()
            for a, b in codepoints.chunks(values):
                found = template_windows(values[a:b], bitmap)
                row = a + found.pop("text").to_numpy()
                yield pd.concat([pd.DataFrame({i: batch[i].array[row] for i in ids}), found], axis=1)
    types = ", ".join(f"{i} string" for i in ids)
    found = texts.select(*(F.col(i).cast("string") for i in ids), "text").mapInPandas(
        rows, f"{types}, place int, window long, slots array<long>, named boolean")
    return found.withColumns({i: F.col(i).cast(texts.schema[i].dataType) for i in ids})


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Which remainders of window hashes occur: at most ``BITMAP_BITS``, however large the benchmark is."""
    bit = F.pmod("window", F.lit(BITMAP_BITS))
    rows = windows.groupBy(F.shiftright(bit, 3).alias("byte")).agg(
        F.bit_or(F.pow(F.lit(2), bit % 8).cast("int")).alias("bits")).toPandas()
    bitmap = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    bitmap[rows["byte"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.uint8)
    return bitmap


def leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold at least ``min_share`` of a benchmark text's template windows.

    Either its windows with names as slots or those with names as plain words have to reach that share; the former
    are given if both do. Windows count together while document and benchmark text run in step and each slot value of the
    benchmark text stands for one value in the document. ``changed`` tells whether any value differs.
    Benchmark texts under five words, or made of placeholders, have no window and are never found. Null texts
    are empty. ``text_key`` tells apart documents with the same id or none.
    """
    prepare_workers(docs.sparkSession)
    items = _windows(benchmark.select("item_id", "text")).withColumnsRenamed({"place": "item_place", "slots": "item_slots"})
    sizes = items.groupBy("item_id", "named").agg(F.count_distinct("item_place").alias("item_windows"))
    seen = _windows(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), _bitmap(items))
    runs = seen.join(items, ["window", "named"]).groupBy("doc_id", "text_key", "item_id", "named",
                                                         (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"),
        F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots")))).alias("values"))
    in_step = F.size("values") == F.size(F.array_distinct(F.col("values.item_slots")))
    found = runs.where(in_step).groupBy("doc_id", "text_key", "item_id", "named").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("windows"),
        F.max(F.exists("values", lambda v: v["item_slots"] != v["slots"])).alias("changed"))
    found = found.join(sizes, ["item_id", "named"]).withColumn("share", F.col("windows") / F.col("item_windows"))
    values = F.struct("windows", "changed", "item_windows", "share")
    return found.where(F.col("share") >= min_share).groupBy("item_id", "doc_id", "text_key").agg(
        F.max_by(values, "named").alias("best")).select("item_id", "doc_id", "text_key", "best.*")


def clean_documents(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The documents without any benchmark text, with their own columns."""
    found = leaks(docs, benchmark, min_share).select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_key")),
                     "left_anti").select("doc.*")


def leaked_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of a document and a benchmark text that it holds, also with other numbers or names."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return leaks(docs, benchmark).select("doc_id", "item_id", "windows", "item_windows", "share", "changed")
