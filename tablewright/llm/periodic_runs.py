"""Stretches of a text that repeat the same words over and over, found while it is read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_WORDS = 6
LEAST_PERIODS = 4
STRETCH = 1 << 16  # words of a long text appended at a time
RUN = "struct<start: long, length: long, period: long>"


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes, which tells the pairs' order."""
    both = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return both ^ both >> np.uint64(32)


class SquareCatcher:
    """Finds repetitions in a sequence of word numbers that grows at its end.

    For each power of two there are catchers: completed blocks of that many words, one for
    every half block. A catcher is compared with the suffixes that each appended word ends. The
    first that equals it, ``period`` words on, closes a square: two equal stretches side by side.
    A square counts at the size with ``size / 2 < period <= size``, so each period has one size.
    Blocks are compared by hashes, built from those of half the size; ``runs`` then looks at the
    words themselves.
    """

    def __init__(self) -> None:
        self.words = np.empty(0, np.int64)
        self.blocks: list[np.ndarray] = []  # by size: a hash of the block that starts at each word
        self.caught: list[int] = []  # by size: start of the next catcher
        self.squares: dict[int, list[np.ndarray]] = {}  # by size: periods and starts of squares

    def append(self, words: np.ndarray, last: bool = False) -> None:
        """Add words; ``last`` also compares the catchers that would wait for more."""
        self.words = np.concatenate([self.words, words])
        level, size = 0, 1
        while 2 * size <= len(self.words):
            self._hash_blocks(level, size)
            self._catch(level, size, last)
            level, size = level + 1, 2 * size

    def _hash_blocks(self, level: int, size: int) -> None:
        if level == len(self.blocks):
            self.blocks.append(np.empty(0, np.uint64))
            self.caught.append(0)
        known, end = len(self.blocks[level]), len(self.words) - size + 1
        if level:
            halves = self.blocks[level - 1]
            new = mixed(halves[known:end], halves[known + size // 2:end + size // 2])
        else:
            new = self.words[known:end].astype(np.uint64) + np.uint64(1)
        self.blocks[level] = np.concatenate([self.blocks[level], new]) if known else new

    def _catch(self, level: int, size: int, last: bool) -> None:
        blocks, start, step = self.blocks[level], self.caught[level], max(1, size // 2)
        end = len(blocks) if last else len(blocks) - size
        if start >= end:
            return
        ahead = blocks[start:end + size]
        if len(ahead) < end + size - start:
            ahead = np.concatenate([ahead, np.zeros(end + size - start - len(ahead), np.uint64)])
        views = np.lib.stride_tricks.sliding_window_view(ahead, size + 1)[::step]
        equal = views[:, 1:] == views[:, :1]
        hits = np.flatnonzero(equal.any(1))
        if len(hits):
            periods = equal[hits].argmax(1) + 1
            own = 2 * periods > size
            if own.any():
                self.squares.setdefault(size, []).append(np.stack([periods[own], start + hits[own] * step]))
        self.caught[level] = start + len(views) * step

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of each run, by start and period.

        Squares of one period from neighbouring catchers belong to one run. It is extended to both
        sides while words one period apart are equal, which is less than a block: otherwise
        the next catcher would have met it as well.
        """
        found = set()
        for size, squares in self.squares.items():
            both = np.concatenate(squares, axis=1)
            periods, starts = both[:, np.lexsort(both[::-1])]
            cuts = np.flatnonzero((np.diff(starts) != max(1, size // 2)) | (np.diff(periods) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)], strict=True):
                run = self._extended(int(starts[a]), int(starts[b - 1]), int(periods[a]), size)
                if run[1] >= max(LEAST_WORDS, LEAST_PERIODS * run[2]):
                    found.add(run)
        return sorted(found, key=lambda r: (r[0], r[2]))

    def _extended(self, first: int, final: int, period: int, size: int) -> tuple[int, int, int]:
        w, low, high = self.words, max(0, first - size), final + size
        before = np.flatnonzero(w[low:first] != w[low + period:first + period])
        start = low + int(before[-1]) + 1 if len(before) else low
        after = w[high:high + 2 * size + period]
        differ = np.flatnonzero(after[:-period] != after[period:])
        end = high + (int(differ[0]) if len(differ) else max(0, len(after) - period)) + period
        return start, end - start, period


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a text's words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    catcher = SquareCatcher()
    for i in range(0, len(ids), STRETCH):
        catcher.append(ids[i:i + STRETCH], last=i + STRETCH >= len(ids))
    return catcher.runs()


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, with only the first period of each run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def with_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and collapse each to its first period.

    Reads ``doc_id`` and ``text``. Words are separated by ASCII white space and numbered from 0. A
    run is a stretch of at least six words, and at least four times its smallest period, in
    which words one period apart are equal and that no neighbouring word extends. Returns for
    every row ``doc_id``, ``runs`` (``start``, ``length`` and ``period``, by start, then period) and
    ``collapsed``, the text's words joined by blanks without those that repeat an earlier period
    of a run. A NULL, empty or blank text has no run and collapses to an empty one. Repeated rows
    stay repeated, and an empty table gives an empty one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            found, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                runs = runs_of(words)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(collapsed(words, runs).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "runs": pa.array(found, kind),
                                              "collapsed": pa.array(texts, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<{RUN}>, collapsed string")
