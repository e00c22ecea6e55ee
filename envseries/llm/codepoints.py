"""Texts as numpy codepoint arrays, several documents at a time."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

LETTER, NUMBER, SPACE, OTHER, END = range(5)
CHUNK_CHARS = 500_000
HASHED_CHARS = 100_000  # what fits a core's cache while words are hashed


@functools.cache
def class_table() -> np.ndarray:
    """The class of every codepoint: letter, number, white space or other."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        dtype=np.uint8, count=sys.maxunicode + 1)
    spaces = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[spaces] = SPACE
    return table


def chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Split a batch into slices of about ``limit`` characters; a longer text gets a slice of its own."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > limit:
            yield start, at
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def joined(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts, each followed by a one-character separator: one string, its codepoints, and where each text ends."""
    whole = "\n".join(texts) + "\n"
    points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    return whole, points, ends


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``lengths`` characters from each start on; never zero.

    Each character is multiplied by a pseudo-random factor of its place, so that runs differ
    by chance only: two of a billion different runs are equal with a probability near 3 %.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    reach = np.diff(starts, append=len(points))
    place = np.arange(starts[0], len(points)) - np.repeat(starts, reach)
    factor = _mixed(np.arange(1, int(reach.max()) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    values = factor[place]
    values *= points[starts[0]:]
    if (lengths < reach).any():
        values[place >= np.repeat(lengths, reach)] = 0
    return np.maximum(_mixed(np.add.reduceat(values, starts - starts[0]) + lengths.astype(np.uint64)), np.uint64(1))


def words(points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words between ASCII white space: which text each is in, its length and a 64-bit hash of it."""
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    blank[ends] = True
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(blank) and not blank[0]:
        edges = np.concatenate([[0], edges])
    starts, stops = edges[::2], edges[1::2]
    return np.searchsorted(ends, starts), stops - starts, run_hashes(points, starts, stops - starts)


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``size`` words of one text starts, and a hash of the run."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    n = len(hashes) - size + 1
    run = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        run = _mixed(run * np.uint64(3) + hashes[k:k + n])
    whole = np.flatnonzero(owner[:n] == owner[size - 1:])
    return whole, run[whole]
