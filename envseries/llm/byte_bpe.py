"""Byte-level byte-pair encoding of whole texts, and decoding back to the same bytes.

Texts are cut into pieces without a regular expression: every codepoint has a class, and
an associative scan over per-character transition functions finds where each piece begins.
The pieces are looked up in a cache; only pieces not seen before go through pair merging,
all of them together in numpy. Token ids and the byte offsets of every piece are kept, so
that any part of the ids can be decoded alone.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm.codepoints import END, LETTER, OTHER, SPACE, chunks, class_table, joined, run_hashes
from envseries.llm.storage import prepare_workers

RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 400_000
LONG_PIECE = 64
NO_RANK = np.iinfo(np.int32).max


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each piece begins, for texts laid out by ``codepoints.joined``; each separator is a piece too.

    The pieces are: an apostrophe with s, t, m, d, re, ve or ll; a run of letters, of numbers or
    of other signs, with one space before it; a run of white space, which leaves its last
    character to what follows.
    """
    n = len(points)
    kind = class_table()[points]
    kind[ends] = END
    before = np.empty_like(kind)
    before[0], before[1:] = END, kind[:-1]
    after = np.empty_like(kind)
    after[-1], after[:-1] = END, kind[1:]
    space, changed = kind == SPACE, kind != before
    blank = points == 32
    blank &= space
    blank_before = np.zeros(n, dtype=bool)
    blank_before[1:] = blank[:-1]
    starts = changed & ~(blank_before & (kind != END))
    starts |= space & (changed | ((after != SPACE) & (after != END)))
    starts |= kind == END

    # A sign run that begins with an apostrophe may be a contraction.
    quote = np.flatnonzero(starts & (points == 39) & (kind == OTHER))
    if len(quote):
        one = points[np.minimum(quote + 1, n - 1)]
        two = points[np.minimum(quote + 2, n - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        length = np.where(short, 1, np.where(long, 2, 0))
        quote, length = quote[length > 0], length[length > 0]
        starts[quote + 1] = False
        tail = quote + 1 + length
        starts[tail[kind[tail] == LETTER]] = True
    return np.flatnonzero(starts)


def open_piece(starts: np.ndarray, n: int) -> np.ndarray:
    """The piece that every character belongs to.

    A character either opens a piece (a constant function of the state) or leaves the state as
    it is (the identity). Composing such functions keeps the last constant, which is associative,
    so a running maximum composes all of them.
    """
    state = np.zeros(n, dtype=np.int64)
    state[starts] = np.arange(len(starts))
    return np.maximum.accumulate(state)


def gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
             rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the stretch of ``data`` that belongs to each of the rows; also where each row ends."""
    length = lengths[rows]
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.arange(total) + np.repeat(starts[rows] - ends + length, length)], ends


def _ragged(parts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


LOOKED_UP_AT_ONCE = 1 << 15  # small arrays stay in a core's cache


class HashRows:
    """Row numbers by 64-bit hash, looked up and added many at a time (open addressing)."""

    def __init__(self):
        self.keys, self.rows, self.size = np.zeros(1 << 16, dtype=np.uint64), np.zeros(1 << 16, dtype=np.int32), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or -1."""
        if len(hashes) > LOOKED_UP_AT_ONCE:
            return np.concatenate([self.find(hashes[at:at + LOOKED_UP_AT_ONCE]) for at in range(0, len(hashes), LOOKED_UP_AT_ONCE)])
        found = np.full(len(hashes), -1, dtype=np.int64)
        last = np.uint64(len(self.keys) - 1)  # the length is a power of two
        at, open_rows = hashes & last, np.arange(len(hashes))
        while len(open_rows):
            keys = self.keys[at]
            same = keys == hashes[open_rows]
            found[open_rows[same]] = self.rows[at[same]]
            on = ~same & (keys != 0)
            at, open_rows = (at[on] + np.uint64(1)) & last, open_rows[on]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number new, different hashes on from the last row."""
        rows = np.arange(self.size, self.size + len(hashes))
        self.size += len(hashes)
        if 2 * self.size > len(self.keys):
            hashes = np.concatenate([self.keys[self.keys != 0], hashes])
            rows = np.concatenate([self.rows[self.keys != 0], rows])
            self.keys = np.zeros(1 << (3 * self.size).bit_length(), dtype=np.uint64)
            self.rows = np.zeros(len(self.keys), dtype=np.int32)
        at = hashes % np.uint64(len(self.keys))
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            placed = self.keys[at] == hashes
            self.rows[at[placed]] = rows[placed]
            hashes, rows, at = hashes[~placed], rows[~placed], (at[~placed] + np.uint64(1)) % np.uint64(len(self.keys))


class Codec:
    """Encoder and decoder for one table of byte sequences and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int32)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.token_bytes = _ragged(self.tokens)
        self.is_partial = np.array([t.decode("utf-8", "ignore").encode() != t for t in self.tokens])
        self.token_decimals = _ragged([b"%d " % i for i in range(len(self.tokens))])
        self.forget()

    def forget(self) -> None:
        self.rows = HashRows()
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge_long(self, piece: bytes) -> list[int]:
        """Pair merging of one long piece with a heap, in n log n steps."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        text = [self.tokens[i] for i in ids]
        heap = [(r, i) for i in range(len(ids) - 1) if (r := self.ranks.get(text[i] + text[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if not text[i] or j >= len(ids) or self.ranks.get(text[i] + text[j]) != rank:
                continue
            text[i], text[j] = text[i] + text[j], b""
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (r := self.ranks.get(text[k] + text[after[k]])) is not None:
                    heapq.heappush(heap, (r, k))
        return [self.ranks[t] for t in text if t]

    def merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pair merging of many pieces at once: each round merges the lowest pair of every open piece."""
        raw, _, sizes = _ragged(pieces)
        ids = self.byte_ids[raw]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        done_ids, done_owner = [], []
        rank = np.full(len(ids), NO_RANK, dtype=np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self.pair_rank(ids[inner], ids[inner + 1])
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            length = np.diff(np.concatenate([first, [len(ids)]]))
            least = np.minimum.reduceat(rank, first)
            open_rows = np.repeat(least < NO_RANK, length)
            if not open_rows.all():
                done_ids.append(ids[~open_rows])
                done_owner.append(owner[~open_rows])
                ids, owner, rank, least, length = (ids[open_rows], owner[open_rows], rank[open_rows],
                                                   least[least < NO_RANK], length[least < NO_RANK])
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == np.repeat(least, length))
            hit = hit[np.concatenate([[True], owner[hit[1:]] != owner[hit[:-1]]])]
            ids[hit] = rank[hit]
            keep = np.ones(len(ids), dtype=bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            rank[at] = NO_RANK
            right = at[(at + 1 < len(ids))]
            right = right[owner[right] == owner[right + 1]]
            rank[right] = self.pair_rank(ids[right], ids[right + 1])
            left = at[at > 0] - 1
            left = left[owner[left] == owner[left + 1]]
            rank[left] = self.pair_rank(ids[left], ids[left + 1])
        if not done_ids:
            return np.zeros(0, dtype=np.int64), np.zeros(len(pieces), dtype=np.int64)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(pieces))

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces, in order, to the cache."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        whole = np.array([self.ranks.get(p, -1) for p in raw], dtype=np.int64)
        is_long = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw)) > LONG_PIECE
        single, many = np.flatnonzero(whole >= 0), np.flatnonzero((whole < 0) & is_long)
        short = np.flatnonzero((whole < 0) & ~is_long)
        merged, counts = self.merge_short([raw[i] for i in short.tolist()])
        long_ids = [self.merge_long(raw[i]) for i in many.tolist()]
        lengths = np.empty(len(raw), dtype=np.int64)
        lengths[single], lengths[short], lengths[many] = 1, counts, [len(x) for x in long_ids]
        order = np.concatenate([single, short, many])
        starts = np.empty(len(raw), dtype=np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order] + len(self.ids)
        self.ids = np.concatenate([self.ids, whole[single], merged, *long_ids]).astype(np.int32)
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, where each text's ids end, and where each piece's ids end."""
        whole, points, ends = joined(texts)
        starts = piece_starts(points, ends)
        lengths = np.diff(starts, append=len(points))
        hashes = run_hashes(points, starts, lengths)
        if self.rows.size > CACHED_PIECES:
            self.forget()
        rows = self.rows.find(hashes)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            first = missing[first]
            self.learn([whole[a:b] for a, b in zip(starts[first].tolist(), (starts + lengths)[first].tolist())])
            self.rows.add(new)
            rows[missing] = self.rows.find(hashes[missing])
        of_end = open_piece(starts, len(points))[ends]
        inner = np.ones(len(rows), dtype=bool)
        inner[of_end] = False
        ids, piece_ends = gathered(self.ids, self.starts, self.lengths, rows[inner])
        text_ends = np.concatenate([[0], piece_ends])[of_end - np.arange(len(of_end))]
        return ids.astype(np.int64), text_ends, piece_ends

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids, and where each id's bytes end."""
        return gathered(*self.token_bytes, ids)


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file (base64 token and rank on each line), built once in each Python process."""
    with open(path, "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def ranks_path(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _slices(data: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw, cut = data.tobytes(), [0, *ends.tolist()]
    return [raw[a:b] for a, b in zip(cut, cut[1:])]


def encoded(text: Column, path: str) -> Column:
    """A struct column of a text's token ids and their number; null counts as the empty text."""
    @F.pandas_udf("ids array<int>, n_tokens long")
    def encode(texts: pd.Series) -> pd.DataFrame:
        texts, out = texts.fillna("").tolist(), []
        for a, b in chunks(texts):
            ids, ends, _ = codec(path).encode(texts[a:b])
            out += np.split(ids.astype(np.int32), ends[:-1])
        return pd.DataFrame({"ids": pd.Series(out, dtype=object), "n_tokens": [len(x) for x in out]})
    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of a column of token ids."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([codec(path).decode(np.asarray(r, dtype=np.int64))[0].tobytes().decode("utf-8", "replace")
                          if r is not None and len(r) else "" for r in rows], dtype=object)
    return decode(ids)


def digests(text: Column, path: str) -> Column:
    """Encode and decode each text; return the token count and SHA-256 digests of both results."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        texts, out, own = texts.fillna("").tolist(), [], codec(path)
        sha = lambda raw: hashlib.sha256(raw).hexdigest()
        for a, b in chunks(texts):
            ids, ends, _ = own.encode(texts[a:b])
            raw, raw_ends = own.decode(ids)
            decimals, decimal_ends = gathered(*own.token_decimals, ids)
            at = lambda bounds: np.concatenate([[0], bounds])[ends]
            out += zip(np.diff(ends, prepend=0).tolist(),
                       (sha(x[:-1]) for x in _slices(decimals, at(decimal_ends))), map(sha, _slices(raw, at(raw_ends))))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return digest(text)


def round_trip_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document.

    Null and empty texts have no tokens and the digest of the empty string. Repeated rows give repeated results.
    """
    prepare_workers(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", digests(F.col("text"), ranks_path(tokenizer_dir)).alias("d"))
    return found.select("doc_id", "d.*")
