"""Passages that repeat themselves, such as a phrase said ten times over.

A run is a stretch of words in which words ``period`` places apart are equal.
Runs are found as an online detector of squares finds them.  As soon as a block
of 1, 2, 4, 8, ... words is complete, a catcher waits behind it: with each word
appended later, the latest words of the block's length are compared with the
block.  Equal ones, at least one and less than two block lengths on, are the
two sides of a square.  Squares of one distance merge into runs, whose ends are
then found by comparing ever shorter windows.

A run of three periods holds a complete block of its level twice, so none is
missed.  The words of many documents are at hand together, so numpy makes the
comparisons of all catchers of one block length in a single sweep; equal
windows are recognised by 64-bit fingerprints that double with each level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.shingles import mix

#: Words searched together, if one document does not have more.
WORDS_AT_ONCE = 1 << 18

_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _doubled(windows: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all windows of ``2 * size`` words from those of ``size`` words."""
    both = windows[:-size] * np.uint64(0x9E3779B97F4A7C15) + windows[size:]
    both ^= both >> np.uint64(32)
    both *= np.uint64(0xD6E8FEB86659FD93)
    both ^= both >> np.uint64(29)
    return both


def _squares(windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again: their starts, and the distance, from ``size`` to ``2 * size - 1``."""
    blocks = -(-len(windows) // size)
    padded = np.zeros((blocks + 1) * size, np.uint64)
    padded[: len(windows)] = windows
    block, later = np.nonzero(padded[size:].reshape(blocks, size) == padded[: blocks * size : size, None])
    start, distance = block * size, size + later
    inside = start + distance < len(windows)
    return start[inside], distance[inside]


def find_runs(words: np.ndarray, longest: int, least: int = 24, times: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs of at least ``least`` words and ``times`` (3 or more) periods.

    ``words`` are numbers that stand for words; no run has more than ``longest`` words.
    """
    levels = [mix(words.astype(np.uint64))]
    reach = np.zeros(len(words), np.int64)  # how far a run goes that starts here or earlier
    runs = [np.zeros((3, 0), np.int64)]
    size = 1
    while times * size <= longest:
        start, period = _squares(levels[-1], size)
        # Squares inside a run of a shorter period only repeat that run.
        fresh = reach[start] < start + period + size
        start, period = start[fresh], period[fresh]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        breaks = np.flatnonzero((np.diff(period) != 0) | (np.diff(start) != size))
        first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(start) - 1]])
        if len(start):
            left, right, period = start[first], start[last] + size, period[first]
            for windows, step in zip(reversed(levels[:-1]), (size >> k for k in range(1, len(levels)))):
                same = lambda at: (at >= 0) & (at + period < len(windows)) & (windows[at.clip(0, len(windows) - 1)] == windows[(at + period).clip(0, len(windows) - 1)])
                left = left - step * same(left - step)
                right = right + step * same(right)
            length = right - left + period
            whole = length >= np.maximum(least, times * period)
            runs.append(np.stack([left, length, period])[:, whole])
            np.maximum.at(reach, left[whole], (left + length)[whole])
            reach = np.maximum.accumulate(reach)
        if 2 * size > len(words):
            break
        levels.append(_doubled(levels[-1], size))
        size *= 2
    found = np.concatenate(runs, axis=1)
    return tuple(found[:, np.lexsort((found[2], found[0]))])


def _searched(texts: list[bytes], least: int, times: int) -> tuple[list[list[dict[str, int]]], list[bytes]]:
    """The runs of each text, and its words without the repetitions."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = [text.split() for text in texts]
    lengths = np.array([len(w) for w in words])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    numbers = np.empty(starts[-1], np.int64)
    for i, own in enumerate(words):
        numbers[starts[i] : starts[i + 1] - 1] = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
    # Between texts stand words that occur once only.
    numbers[starts[1:] - 1] = -1 - np.arange(len(texts))
    start, length, period = find_runs(numbers, int(lengths.max(initial=0)), least, times)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change) == 0
    cuts = np.searchsorted(start, starts)
    runs, shorter = [], []
    for i, own in enumerate(words):
        found = slice(cuts[i], cuts[i + 1])
        spans = zip((start[found] - starts[i]).tolist(), length[found].tolist(), period[found].tolist())
        runs.append([dict(zip(("start", "length", "period"), span)) for span in spans])
        shorter.append(b" ".join(compress(own, kept[starts[i] :]) if runs[-1] else own))
    return runs, shorter


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs(doc_id, text)``.

    ``runs`` lists ``(start, length, period)`` in words, by start and then
    period: every stretch of at least ``least`` words and ``times`` periods
    that no neighbouring word continues.  The period is the smallest one.
    ``collapsed`` has the text's words, joined by one space, without what runs
    repeat after their first period.  Words are separated by ASCII white space
    and compared as they are written.  Null, empty and blank texts have no runs
    and collapse to an empty text.  Repeated rows stay; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            # A word and the space after it take two bytes at least.
            group = np.cumsum([len(text) for text in texts]) // (2 * WORDS_AT_ONCE)
            for g in np.unique(group):
                at = np.flatnonzero(group == g)
                runs, shorter = _searched(texts[at[0] : at[-1] + 1], least, times)
                columns = [batch["doc_id"].slice(at[0], len(at)), pa.array(runs, pa.list_(_SPAN)), pa.array(shorter, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
