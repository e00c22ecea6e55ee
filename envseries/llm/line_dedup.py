"""Removal of lines that many documents share, such as menus, notices and signatures.

Only hashes of lines travel. They are range-partitioned by hash and document and sorted by
hash, document and position, so that a task streams over them and keeps one row for the first
occurrence in each document, with the places of all others. Counting those rows gives the
number of documents of a line. The result is a compressed bitmap of kept lines for every
document that loses any; texts are joined with it once, at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.storage import prepare_workers, stored

MIN_CHARS = 1
MIN_DOCUMENTS = 10
BLANKS = b" \t\n\v\f\r"


def _line_hashes(min_chars: int):
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            high, low, sizes, places = [], [], [], []
            for text in batch["text"]:
                found = 0
                for at, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")):
                    key = line.strip(BLANKS).lower()
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        digest = xxhash.xxh3_128_intdigest(key)
                        high.append(digest >> 64)
                        low.append(digest & 0xFFFFFFFFFFFFFFFF)
                        places.append(at)
                        found += 1
                sizes.append(found)
            rows = np.repeat(np.arange(len(batch)), sizes)
            yield pd.DataFrame({"high": np.array(high, dtype=np.uint64).view(np.int64),
                                "low": np.array(low, dtype=np.uint64).view(np.int64),
                                "id_key": batch["id_key"].array[rows], "text_key": batch["text_key"].array[rows],
                                "place": np.array(places, dtype=np.int32)})
    return hashes


def _first_occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sorted occurrences: the first of every line in every document, with the places of all of them there."""
    key = ["high", "low", "id_key", "text_key"]
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        same = np.ones(len(rows) - 1, dtype=bool)
        for name in key:
            values = rows[name].to_numpy()
            same &= values[1:] == values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(~same) + 1])
        held = rows.iloc[starts[-1]:]
        yield _with_places(rows, starts[:-1], starts[1:])
    if held is not None:
        yield _with_places(held, np.array([0]), np.array([len(held)]))


def _with_places(rows: pd.DataFrame, starts: np.ndarray, stops: np.ndarray) -> pd.DataFrame:
    place = rows["place"].to_numpy()
    places = pd.Series([place[a:b] for a, b in zip(starts.tolist(), stops.tolist())], dtype=object)
    return rows.iloc[starts].drop(columns="place").reset_index(drop=True).assign(places=places)


def _keys(document: str = "") -> list[Column]:
    """Hashes of a document's id and text. They are never null, which would have pandas round the ids next to it."""
    return [F.xxhash64(f"{document}doc_id").alias("id_key"), F.xxhash64(f"{document}text").alias("text_key")]


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Compressed bitmaps of the lines to keep: columns ``id_key``, ``text_key``, ``keep``.

    A line goes if its key, which is the line without ASCII white space at its ends and with A-Z in
    lower case, has at least ``min_chars`` characters and occurs in at least ``min_documents``
    documents. Only documents that lose a line have a row. Repeated rows count as one document;
    rows with one id and different texts are different documents, and so are different texts without an id.
    """
    prepare_workers(docs.sparkSession)
    lines = docs.select("text", *_keys()).mapInPandas(
        _line_hashes(min_chars), "high long, low long, id_key long, text_key long, place int")
    order = ["high", "low", "id_key", "text_key"]
    occurrences = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order, "place").mapInPandas(
        _first_occurrences, "high long, low long, id_key long, text_key long, places array<int>"))
    common = stored(occurrences.groupBy("high", "low").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
                    .select("high", "low"))  # stored, so that the join can split the rows of a very common line
    gone = occurrences.join(common, ["high", "low"]).groupBy("id_key", "text_key").agg(
        F.flatten(F.collect_list("places")).alias("places"))

    @F.pandas_udf("binary")
    def bitmap(rows: pd.Series) -> pd.Series:
        out = []
        for places in rows:
            bits = np.ones(int(places.max()) // 8 * 8 + 8, dtype=np.uint8)
            bits[places] = 0
            out.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        return pd.Series(out, dtype=object)
    return gone.select("id_key", "text_key", bitmap("places").alias("keep"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """A text without the lines that its bitmap drops, its number of lines before, and of lines dropped."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8))[:len(lines)].tolist()
    kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def without_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents with ``kept`` (the text left, its number of lines before and of lines dropped) next to their columns in ``doc``.

    A null text counts as one empty line. A document that loses all lines has an empty text.
    """
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def apply(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kept_lines(t, k) for t, k in zip(texts, bitmaps)], columns=["text", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("doc")).select("doc", *_keys("doc."))
    return rows.join(line_bitmaps(docs, min_chars, min_documents), ["id_key", "text_key"], "left").select(
        "doc", apply(F.col("doc.text"), F.col("keep")).alias("kept"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many lines it has, how many it shares with at least nine others, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_common_lines(docs).select("doc.doc_id", "kept.n_lines", "kept.n_dropped",
                                             F.sha2(F.encode("kept.text", "UTF-8"), 256).alias("kept_sha256"))
