"""Documents that share most of their word shingles, by an exact Jaccard similarity join.

Documents with the same set of shingles form one class. Two steps leave few classes to compare:

1. A class can only have a partner if nearly all its shingles occur in other classes. A fixed part of all
   shingles, chosen by hash, shows that this fails for most.
2. The shingles of the others are ordered by how many classes have them. Similar sets share one of their rarest
   shingles, so that each set is indexed by a short prefix. Frequent shingles would make long postings:
   there the prefix is longer, and pairs of shingles are indexed.

Every posting first compares its most typical class, its centre, with all others, which joins large groups of near
copies. Only classes that are still apart after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import codepoints
from envseries.llm.graph import components
from envseries.llm.storage import prepare_workers, saved

SHINGLE_WORDS = 4
PERCENT = 85
FREQUENT = 64
SAMPLED = 4
LARGE_SET = 64
GROUP_PART = 2000
# Bits of the filters that keep most texts and sets out of a shuffle: 8 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 26


def shingle_sets(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The different shingles of each text as sorted 64-bit hashes. A-Z count as lower case; fewer words are one shingle."""
    texts = [text or "" for text in texts]
    for a, b in codepoints.chunks(texts, codepoints.HASHED_CHARS):
        _, points, ends = codepoints.joined(texts[a:b])
        owner, _, words = codepoints.words(points + 32 * ((points >= 65) & (points <= 90)).astype(np.uint32), ends)
        sizes = np.bincount(owner, minlength=b - a)
        first, hashes = codepoints.windows(words, owner, shingle_words)
        bounds = np.searchsorted(owner[first], np.arange(b - a + 1))
        stops = np.cumsum(sizes)
        for text, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if low == high and sizes[text]:
                own = slice(stops[text] - sizes[text], stops[text])
                yield codepoints.windows(words[own], owner[own], int(sizes[text]))[1]
            else:
                yield np.unique(hashes[low:high])


def _class_of(found: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes()))))


def _classes(shingle_words: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(len(s), _class_of(s)) for s in shingle_sets(batch["text"].tolist(), shingle_words)]
            yield pd.DataFrame(found, columns=["n", "class"], dtype="int64")
    return read


def _sampled(shingle_words: int):
    """Shingles whose hash lies in the lowest part of all hashes."""
    limit = np.uint64((1 << 64) // SAMPLED)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].tolist(), shingle_words))
            taken = [s[:np.searchsorted(s, limit)] for s in sets]
            yield pd.DataFrame({"shingle": np.concatenate([*taken, np.zeros(0, np.uint64)]).view(np.int64),
                                "class": np.repeat(np.array([_class_of(s) for s in sets], dtype=np.int64), [len(t) for t in taken])})
    return read


def _missing(percent: int) -> Column:
    """How many of its ``n`` shingles a set may lack in a similar one."""
    return F.floor((100 - percent) * F.col("n") / 100)


def _signatures(percent: int, frequent_from: int):
    """Index entries of each set, from those of its shingles that other sets have as well.

    ``shared`` holds them with their frequency. In any division of shingles into kinds, of which some need two in common,
    similar sets have enough in common in one kind if the prefixes hold more useful shingles than one set may lack in the
    other; a kind that needs two loses one. Frequent shingles are divided by hash. As both sets must divide them alike, the number of kinds
    follows from a size by powers of two, and sets near the next power are indexed for both.
    """
    def entries(found: np.ndarray, frequent: np.ndarray, unique: int, missing: int, size: int) -> np.ndarray:
        kinds = size // 32 if size >= LARGE_SET else 0
        if not kinds:
            single = found[:max(missing + 1 - unique, 0)]
            return codepoints._mixed(single + np.uint64(size))
        kind = np.where(frequent, (found % np.uint64(kinds)).astype(np.int64), -1)
        _, again = np.unique(kind, return_index=True)
        useful = np.ones(len(found), dtype=np.int64)
        useful[again[kind[again] >= 0]] = 0
        length = int(np.searchsorted(np.cumsum(useful), max(missing + 1 - unique, 0))) + 1 if missing >= unique else 0
        found, kind = found[:length], kind[:length]
        out = [codepoints._mixed(found[kind < 0] + np.uint64(size))]
        for k in np.unique(kind[kind >= 0]):
            own = np.sort(found[kind == k])
            a, b = np.triu_indices(len(own), 1)
            out.append(codepoints._mixed(codepoints._mixed(own[a] + np.uint64(size)) + own[b]))
        return np.concatenate(out)

    @F.pandas_udf("array<long>")
    def apply(n: pd.Series, shared: pd.Series, counts: pd.Series) -> pd.Series:
        rows = []
        for size, found, count in zip(n.tolist(), shared, counts):
            found, count = np.asarray(found, dtype=np.int64).view(np.uint64), np.asarray(count, dtype=np.int64)
            order = np.lexsort((found, count))
            found, count = found[order], count[order]
            power = 1 << size.bit_length() - 1
            powers = [power, 2 * power] if 100 * size >= percent * 2 * power else [power]
            missing = (100 - percent) * size // 100
            rows.append(np.concatenate([entries(found, count >= frequent_from, size - len(found), missing, p) for p in powers]).view(np.int64))
        return pd.Series(rows, dtype=object)
    return apply


def _possible(percent: int) -> Column:
    """Whether two sets can be similar, by their sizes and by how many of their shingles occur elsewhere.

    Holds for groups of sets, too, given the smallest size and the largest number in each.
    """
    least = F.least("a.room", "b.room")
    return 100 * least >= percent * (F.col("a.n") + F.col("b.n") - least)


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _maybe_among(name: str, keys: DataFrame) -> Column:
    """True where column ``name`` has a value that it has in ``keys``, and false for most others, as long as the filter has room."""
    bit = F.pmod(name, F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    filled = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for bucket, bits in parts.collect():
        filled[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(filled)

    @F.pandas_udf("boolean")
    def among(values: pd.Series) -> pd.Series:
        at = values.to_numpy() % FILTER_BITS
        return pd.Series(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)
    return among(name)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of classes whose sets have at least ``percent`` of their union in common."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_alike(x, y, percent) for x, y in zip(left, right)], dtype=bool)
    paired = sets.where(_maybe_among("class", pairs.select(F.explode(F.array("a", "b")).alias("class"))))
    left = paired.select(F.col("class").alias("b"), F.col("shingles").alias("left"))
    right = paired.select(F.col("class").alias("a"), F.col("shingles").alias("right"))
    return pairs.join(left, "b").join(right, "a").where(alike("left", "right")).select("a", "b")


def _links_within_groups(members: DataFrame, links: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    """Further links between classes that share a posting but are not connected yet.

    All postings with the same centre form one group. Its sets are dealt into parts of a few hundred, and each two
    parts meet in a task, which compares those that can be similar. So sets travel, not pairs.
    """
    roots = components(links).select(F.col("node").alias("class"), "root")
    members = saved(members.select(F.col("a.class").alias("centre"), "class", "n", "room")
                    .join(roots, "class", "left").withColumn("root", F.coalesce("root", "class")), "rooted")
    open_groups = members.groupBy("centre").agg(
        F.min("n").alias("n"), F.max("room").alias("room"), F.ceil(F.count("*") / size).cast("int").alias("parts"),
        F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    part = F.pmod(F.hash("class"), F.col("parts"))
    candidates = saved(members.alias("a").join(open_groups.alias("b"), "centre").where(_possible(percent))
                       .select("centre", "class", "a.n", "a.room", "root", "parts"), "candidates")
    dealt = (candidates.join(sets.where(_maybe_among("class", candidates)).select("class", "shingles"), "class")
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        n, room, root, side = (rows[name].to_numpy() for name in ("n", "room", "root", "part"))
        crossing = rows["low"].iloc[0] != rows["high"].iloc[0]
        shingles, found = rows["shingles"].tolist(), []
        for at in range(len(rows) - 1):
            later = slice(at + 1, None)
            least = np.minimum(room[at], room[later])
            able = (root[later] != root[at]) & (100 * least >= percent * (n[at] + n[later] - least))
            if crossing:
                able &= side[later] != side[at]
            found += [(at, at + 1 + k) for k in np.flatnonzero(able).tolist() if _alike(shingles[at], shingles[at + 1 + k], percent)]
        names = rows["class"].to_numpy()
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})
    return dealt.groupBy("centre", "low", "high").applyInPandas(compared, "a long, b long")


def class_links(docs: DataFrame, classes: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                frequent: int = FREQUENT, part: int = GROUP_PART) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes with similar sets, directly or through others.

    ``classes`` has a ``class`` with the size ``n`` of its set and the ``text_key`` of one of its texts. Shingles of
    ``frequent`` classes or more are indexed in pairs; groups are compared in parts of about ``part`` classes.
    """
    sampled = docs.select("text").mapInPandas(_sampled(shingle_words), "shingle long, class long")
    alone = sampled.groupBy("shingle").agg(F.min("class").alias("class"), F.max("class").alias("last")).where(
        "class = last").groupBy("class").agg(F.count("*").alias("alone"))
    hopeful = saved(classes.join(alone, "class", "left").where(F.coalesce("alone", F.lit(0)) <= _missing(percent))
                    .select("class", "n", "text_key"), "classes")

    @F.pandas_udf("array<long>")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([s.view(np.int64) for s in shingle_sets(texts.tolist(), shingle_words)], dtype=object)
    keyed = docs.select("text", F.xxhash64("text").alias("text_key"))
    texts = keyed.where(_maybe_among("text_key", hopeful)).groupBy("text_key").agg(F.first("text").alias("text")).join(hopeful, "text_key")
    sets = saved(texts.select("class", "n", read("text").alias("shingles")), "sets")

    shingles = sets.select("class", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("count")).where("count > 1")
    known = shingles.join(counts, "shingle").groupBy("class").agg(
        F.collect_list("shingle").alias("shared"), F.collect_list("count").alias("counts"),
        F.sum("count").alias("uses")).join(sets.select("class", "n"), "class").where(
        F.col("n") - F.size("shared") <= _missing(percent))
    index = saved(known.select("class", "n", F.size("shared").alias("room"), (F.col("uses") / F.col("n")).alias("usual"),
                               F.explode(_signatures(percent, frequent)("n", "shared", "counts")).alias("entry")).distinct(), "index")
    typical = F.max(F.struct("usual", "class", "n", "room"))
    centres = index.groupBy("entry").agg(typical.alias("a"), F.count("*").alias("members")).where("members > 1")
    members = saved(index.join(centres, "entry").where("class <> a.class").select("a", "class", "n", "room").distinct(), "members")
    first = members.alias("b").where(_possible(percent)).select(F.col("a.class").alias("a"), F.col("class").alias("b"))
    links = saved(_similar(first, sets, percent), "links")
    return links.unionByName(_links_within_groups(members, links, sets, percent, part))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                      frequent: int = FREQUENT, part: int = GROUP_PART) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest document id reachable over similar sets.

    Documents without words have no shingles and are linked with nothing. Repeated rows stay; a null id is never
    the smallest one, and a group of null ids has a null component.
    """
    prepare_workers(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    @F.pandas_udf("n long, class long")
    def classed(texts: pd.Series) -> pd.DataFrame:
        return next(_classes(shingle_words)(iter([texts.to_frame("text")])))
    found = saved(rows.select("doc_id", "text_key", classed("text").alias("set")).select("doc_id", "text_key", "set.*"), "found")
    classes = saved(found.where("n > 0").groupBy("class").agg(
        F.first("n").alias("n"), F.min("text_key").alias("text_key"), F.min("doc_id").alias("first")), "classes")
    groups = components(class_links(docs, classes.select("class", "n", "text_key"), shingle_words, percent, frequent, part))
    linked = groups.withColumnRenamed("node", "class").join(classes, "class").select("class", "root", "first")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    roots = classes.select("class", "first").join(linked.join(least, "root").select("class", "least"), "class", "left").select(
        "class", F.coalesce("least", "first").cast(id_type).alias("least"))
    joined = found.join(roots, "class", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of documents that share most of theirs."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
