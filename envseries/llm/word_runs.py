"""Runs of words that repeat with a fixed period, found in a grammar of the texts.

The word numbers of many texts are compressed together by Re-Pair: pairs of neighbours that occur
repeatedly become new symbols, the most frequent first, until few such pairs are left. What is left of
each text is then halved into pairs as well, so that every text is derived from one symbol. A run
is cut by the boundary between the two parts of some symbol that holds the whole run. It is
therefore enough to look at each symbol once, for runs over its boundary; they are copied to all
places where the symbol occurs, and pieces of longer runs are dropped.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from envseries.llm.codepoints import _mixed, chunks
from envseries.llm.storage import prepare_workers

LEAST_WORDS = 6
LEAST_REPEATS = 4
FEW_PAIRS = 64
CELLS = 1 << 20


class Grammar:
    """The symbols made from pairs: where one occurrence of each starts, is cut and stops, and where all occurrences start."""

    def __init__(self, words: np.ndarray, text_starts: np.ndarray):
        """``words`` are small numbers; ``text_starts`` has where each text that is not empty starts."""
        self.parts: list[np.ndarray] = []
        self.places: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        symbols, starts = words.astype(np.int64), np.arange(len(words))
        first = np.zeros(len(words) + 1, dtype=bool)
        first[text_starts] = first[-1] = True
        self._end = len(words)
        while len(symbols) > 1:
            chosen = self._frequent(symbols, first[starts])
            if len(chosen) * FEW_PAIRS < len(symbols):
                break
            symbols, starts = self._joined(symbols, starts, chosen)
        while len(symbols) > len(text_starts):
            opens = np.flatnonzero(first[starts])
            rank = np.arange(len(symbols)) - np.repeat(opens, np.diff(opens, append=len(symbols)))
            chosen = np.flatnonzero((rank[:-1] % 2 == 0) & ~first[starts[1:]])
            symbols, starts = self._joined(symbols, starts, chosen)

    @staticmethod
    def _frequent(symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Places of pairs that occur repeatedly and are more frequent than the pairs they overlap with."""
        at = np.flatnonzero(~opens[1:])
        _, pair, counts = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
        # Frequencies by powers of two, and chance within a power: pairs of a text then seldom queue up behind each other.
        weight = np.where(counts > 1, np.log2(counts).astype(np.uint64) + np.uint64(1), np.uint64(0)) << np.uint64(57)
        weight |= np.where(counts > 1, _mixed(np.arange(1, len(counts) + 1, dtype=np.uint64)) >> np.uint64(7), np.uint64(0))
        weights = np.zeros(len(symbols) + 1, dtype=np.uint64)
        weights[at + 1] = weight[pair]
        edges = np.flatnonzero(weights[1:] != weights[:-1]) + 1
        starts, stops = np.concatenate([[0], edges]), np.concatenate([edges, [len(weights)]])
        level = np.concatenate([[0], weights[starts], [0]]).astype(np.uint64)
        peak = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
        starts, stops = starts[peak] - 1, stops[peak] - 1
        # Equal neighbouring pairs come from one word repeated: every second of them is taken.
        taken = (stops - starts + 1) // 2
        return np.repeat(starts, taken) + 2 * (np.arange(taken.sum()) - np.repeat(np.cumsum(taken) - taken, taken))

    def _joined(self, symbols: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, sample, symbol = np.unique(symbols[chosen] << 32 | symbols[chosen + 1], return_index=True, return_inverse=True)
        bounds = np.append(starts, self._end)
        self.parts.append(np.stack([bounds[chosen[sample] + k] for k in range(3)]))
        self.places.append((symbol + self.size, starts[chosen]))
        symbols = symbols.copy()
        symbols[chosen] = symbol + self.size + self._end
        self.size += len(sample)
        kept = np.ones(len(symbols), dtype=bool)
        kept[chosen + 1] = False
        return symbols[kept], starts[kept]


def _equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from places ``a`` and ``b`` on, forwards or backwards, up to ``most``."""
    out = np.zeros(len(a), dtype=np.int64)
    going, width = np.flatnonzero(most > 0), 8
    while len(going):
        for part in np.array_split(going, len(going) * width // CELLS + 1):
            reach = out[part][:, None] + np.arange(width)
            inside = reach < most[part][:, None]
            reach = np.where(inside, reach, 0) * step
            same = inside & (words[a[part][:, None] + reach] == words[b[part][:, None] + reach])
            out[part] += np.where(same.all(axis=1), width, same.argmin(axis=1))
        full = (out[going] % 8 == 0) & (out[going] < most[going]) & (out[going] > 0)
        going = going[full]
        going = going[words[a[going] + step * out[going]] == words[b[going] + step * out[going]]]
        width = min(width * 4, 4096)
    return out


def _candidates(blocks: np.ndarray, cut: np.ndarray, room: np.ndarray, size: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and periods from ``size`` on to twice that, for which the ``size`` words next to the cut recur a period away.

    ``blocks[i]`` stands for the ``size`` words from i on; ``room`` is the longest period to try.
    """
    which, periods = [], []
    able = np.flatnonzero(room >= size)
    for part in np.array_split(able, len(able) * size // CELLS + 1):
        period = size + np.arange(size)
        fits = period <= room[part][:, None]
        here = cut[part] if step > 0 else cut[part] - size
        there = np.where(fits, here[:, None] + step * period, here[:, None])
        row, column = np.nonzero(fits & (blocks[there] == blocks[here][:, None]))
        which.append(part[row])
        periods.append(period[column])
    return (np.concatenate(which), np.concatenate(periods)) if which else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _runs_over_cuts(words: np.ndarray, parts: np.ndarray, least_words: int, repeats: int) -> tuple[np.ndarray, ...]:
    """Runs over the boundary of each symbol, within the symbol: its number, and the run's start, stop and period."""
    start, cut, stop = parts
    found = []
    blocks, size = words.astype(np.uint64), 1
    low, high = cut.copy(), cut.copy()  # how far runs of shorter periods reach: multiples of them are no periods of their own
    while True:
        able = np.flatnonzero(stop - start >= max(repeats * size, least_words))
        if not len(able):
            break
        at, lo, hi = cut[able], start[able], stop[able]
        whole = (hi - lo) // repeats
        ahead = _candidates(blocks, at, np.minimum(whole, (hi - at) // 2), size, 1)
        behind = _candidates(blocks, at, np.minimum(whole, (at - lo) // 2), size, -1)
        ahead = [x[at[ahead[0]] + 2 * ahead[1] > high[able[ahead[0]]]] for x in ahead]
        behind = [x[at[behind[0]] - 2 * behind[1] < low[able[behind[0]]]] for x in behind]
        # A run's words equal those a period on: from the cut on for runs ahead, from a period before it for runs behind.
        for (which, p), back in ((ahead, 0), (behind, 1)):
            rows, a = able[which], at[which] - back * p
            right = _equal_words(words, a, a + p, stop[rows] - a - p, 1)
            left = _equal_words(words, a - 1, a + p - 1, a - start[rows], -1)
            square = (left if back else right) >= p
            rows, p, first, last = rows[square], p[square], (a - left)[square], (a + p + right)[square]
            np.minimum.at(low, rows, first)
            np.maximum.at(high, rows, last)
            long = last - first >= np.maximum(least_words, repeats * p)
            found.append(np.stack([rows[long], first[long], last[long], p[long]]))
        blocks[:-size] = _mixed(blocks[:-size] * np.uint64(3) + _mixed(blocks[size:] + np.uint64(size)))
        size *= 2
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 4


def find_runs(words: np.ndarray, sizes: np.ndarray, least_words: int = LEAST_WORDS,
              repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts that lie one after the other in ``words``, by start and period.

    A run is a stretch of words with smallest period q and at least ``repeats`` times q words, ``least_words`` at least,
    that no neighbouring word of the same text extends.
    """
    text_starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    grammar = Grammar(words, text_starts)
    if not grammar.size:
        return (np.zeros(0, np.int64),) * 3
    parts = np.concatenate(grammar.parts, axis=1)
    symbol, start, stop, period = _runs_over_cuts(words, parts, least_words, repeats)
    if not len(symbol):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(symbol, kind="stable")
    symbol, start, stop, period = symbol[order], start[order], stop[order], period[order]
    has_run = np.zeros(grammar.size, dtype=bool)
    has_run[symbol] = True
    runs = []
    for symbols, places in grammar.places:
        held = has_run[symbols]
        symbols, places = symbols[held], places[held]
        first, last = np.searchsorted(symbol, symbols), np.searchsorted(symbol, symbols, side="right")
        run = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange((last - first).sum())
        moved = np.repeat(places, last - first) - parts[0][symbol[run]]
        runs.append(np.stack([start[run] + moved, stop[run] + moved, period[run]]))
    start, stop, period = np.concatenate(runs, axis=1)
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    # Pieces of a run lie inside it; two runs of one period never do.
    reach = np.maximum.accumulate(stop + period * (len(words) + 1))
    whole = np.append(True, stop[1:] + period[1:] * (len(words) + 1) > reach[:-1])
    start, stop, period = start[whole], stop[whole], period[whole]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))
    start, stop, period = start[smallest], stop[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (stop - start)[order], period[order]


def _batch_runs(texts: list[str | None], least_words: int, repeats: int) -> Iterator[tuple[list[dict], str]]:
    texts = [text or "" for text in texts]
    for a, b in chunks(texts):
        words = [text.encode("utf-8", "replace").split() for text in texts[a:b]]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        known = {word: number for number, word in enumerate(dict.fromkeys(itertools.chain(*words)))}
        numbers = np.fromiter(map(known.__getitem__, itertools.chain(*words)), np.int64, int(sizes.sum()))
        start, length, period = find_runs(numbers, sizes, least_words, repeats)
        ends = np.cumsum(sizes)
        bounds = np.searchsorted(start, np.append(0, ends))
        for text, low, high, offset in zip(words, bounds, bounds[1:], ends - sizes):
            runs = list(zip((start[low:high] - offset).tolist(), length[low:high].tolist(), period[low:high].tolist()))
            if runs:
                change = np.zeros(len(text) + 1, dtype=np.int64)
                for s, n, q in runs:
                    change[s + q] += 1
                    change[s + n] -= 1
                text = [w for w, repeated in zip(text, np.cumsum(change[:-1]).tolist()) if not repeated]
            yield [{"start": s, "length": n, "period": q} for s, n, q in runs], b" ".join(text).decode()


def word_runs(docs: DataFrame, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Columns ``doc_id``, ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    ``collapsed`` is the text with one space between words and only the first period of every run. Null and
    empty texts have no runs and an empty collapsed text. Every row is read on its own, repeated ones too.
    """
    prepare_workers(docs.sparkSession)
    runs = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_batch_runs(batch.column("text").to_pylist(), least_words, repeats))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r for r, _ in rows], runs), pa.array([t for _, t in rows], pa.string())],
                ["doc_id", "runs", "collapsed"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
