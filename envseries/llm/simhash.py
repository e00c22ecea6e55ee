"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all word
shingles of a text. Texts that share most shingles differ in few bits. Two fingerprints of
eight bytes that differ in at most ``max_bits`` bits agree in at least ``8 - max_bits`` bytes.
An inverted index over positional bytes finds all pairs with that many bytes in common,
counts the bytes that each pair shares, and compares the whole fingerprints of those left.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.graph import components
from envseries.llm.storage import prepare_workers, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LONG_POSTING = 5_000
_BIT_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[size - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(8) * 256
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BIT_OF_BYTE
    return int(np.packbits(2 * counts > len(hashes), axis=1, bitorder="little").ravel().view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return apply(text)


def _byte(value: Column, place: int) -> Column:
    return F.shiftright(value, 8 * place).bitwiseAND(F.lit(0xFF)).cast("int")


def _shared_bytes(a: str, b: str) -> Column:
    differing = F.col(a).bitwiseXOR(F.col(b))
    return sum((_byte(differing, p) == 0).cast("int") for p in range(8))


def _indexed_places(least: int) -> list[tuple[int, ...]]:
    """Places of bytes to index together, so that any ``least`` of the eight places hold one of the choices.

    For up to three places these are all choices of that many. For four or more, 20 of the 56 choices
    of three are enough: with the places in three rings, those within a ring, and those with two
    places in one ring and one in the next.
    """
    if least < 4:
        return list(itertools.combinations(range(8), least))
    rings = [(r, r, r) for r in range(3)] + [(0, 0, 1), (1, 1, 2), (0, 2, 2)]
    return [c for c in itertools.combinations(range(8), 3) if tuple(sorted(p % 3 for p in c)) in rings]


def _neighbours(max_flips: int) -> list[int]:
    flips = [sum(1 << b for b in bits) for n in range(max_flips + 1) for bits in itertools.combinations(range(64), n)]
    return [f - (1 << 64) if f >= 1 << 63 else f for f in flips]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, long_posting: int = LONG_POSTING) -> DataFrame:
    """Links that connect all different fingerprints within ``max_bits`` bits, directly or through others.

    ``prints`` has one column ``print`` of different values. A posting of the index holds the
    fingerprints that agree in one choice of up to three positional bytes. Short postings are
    joined with themselves. Fingerprints in long postings come from large groups of near copies,
    where pairs would grow with the square of the group: each of them names all values within half
    of ``max_bits`` instead, and is linked to the smallest one that names the same value. Two
    fingerprints within ``max_bits`` always have such a value between them, and at most as many
    name a value as lie around it. For an odd number one side of a link may be a bit further off.
    """
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be from 1 to 7")
    least = 8 - max_bits
    keys = [sum((_byte(F.col("print"), p) * (1 << 8 * i) for i, p in enumerate(places)), F.lit(number << 24))
            for number, places in enumerate(_indexed_places(least))]
    # A few megabytes of fingerprints make many postings: spread them first.
    spread = stored(prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print"))
    postings = spread.select("print", F.explode(F.array(*keys)).alias("key"))
    long_keys = stored(postings.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > long_posting).select("key"))
    dense = stored(postings.join(long_keys, "key").select("print").distinct())
    if dense.isEmpty():
        short = postings
        links = None
    else:
        short = postings.join(long_keys, "key", "left_anti")
        flips = F.explode(F.array(*map(F.lit, _neighbours((max_bits + 1) // 2)))).alias("flip")
        named = dense.select("print", flips).withColumn("value", F.col("print").bitwiseXOR(F.col("flip")))
        near = F.when(F.bit_count("flip") <= max_bits // 2, F.col("print"))
        firsts = named.groupBy("value").agg(F.min(near).alias("a"), F.count("*").alias("n")).where("n > 1")
        links = named.join(firsts, "value").where("print <> a").select("a", F.col("print").alias("b")).distinct()
    pairs = (short.select("key", F.col("print").alias("a"))
             .join(short.select("key", F.col("print").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (_shared_bytes("a", "b") >= least)
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b").distinct())
    return pairs if links is None else pairs.unionByName(links)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Every row's ``doc_id``, ``text_key`` and ``print``, with ``root``, a fingerprint that names its group, and the group's smallest id."""
    prepare_workers(docs.sparkSession)
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), shingle_words).alias("print")))
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(fingerprint_links(firsts.select("print"), max_bits))
    linked = stored(roots.join(firsts, roots["node"] == firsts["print"]).select("print", "root", "first"))
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    moved = linked.join(least, "root").select("print", "root", "least")
    groups = firsts.join(moved, "print", "left").select("print", F.coalesce("root", "print").alias("root"),
                                                        F.coalesce("least", "first").alias("component_id"))
    return prints.join(groups, "print")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns ``doc_id``, ``print`` and ``component_id``, the smallest document id reachable over linked fingerprints.

    Null and empty texts have the fingerprint zero and form a group like any other. Repeated
    rows stay; a null id is never the smallest one, and a group of null ids has a null component.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, with its own columns.

    Of equal rows one stays, and so does one text of each group if different texts share an id. Documents
    without an id all stay, as no group can name them.
    """
    own = F.struct("doc_id", "text_key")
    kept = _grouped(docs, shingle_words, max_bits).where("doc_id is not null").groupBy("root").agg(F.min(own).alias("kept"))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("kept", F.struct("doc.doc_id", F.xxhash64("doc.text").alias("text_key")))
    named = rows.join(kept, "kept", "left_semi").dropDuplicates(["kept"])
    return named.select("doc.*").unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and the id of its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
