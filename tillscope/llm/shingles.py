"""Hashes of words and word shingles for whole Arrow batches of texts.

A word is a run of bytes other than the ASCII white space characters (space
and ``\\x09`` to ``\\x0D``); ``A`` to ``Z`` count as lower case.  All words of
a batch are hashed together with numpy, straight from the batch's UTF-8
buffer, so no Python string is made per word.  Equal words have equal 64-bit
hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; bounds the working memory of a batch.
BLOCK_BYTES = 1 << 20
#: Bytes of text in a part of a batch, unless a single text has more.
PART_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and all other ASCII characters but letters and digits.
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def parts(batches: Iterable[pa.RecordBatch], most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in batches whose column ``text`` has about ``most`` bytes.

    What is computed for all words of a batch takes many times the memory of
    its text; long documents would otherwise fill a worker.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // most)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP: np.ndarray = _powers(_BASE, 1)
_DOWN: np.ndarray = _powers(_BASE, 1)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    return _UP, _DOWN


def _text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts and ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words start and end.

    With ``letters_only``, ASCII punctuation separates words as white space does.

    Null and blank texts have no words.  Text ``i`` owns the hashes from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    data, offsets = _text_buffer(texts)
    space = _NO_LETTER if letters_only else _SPACE
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = _block_end(data, offsets, at, space)
        block = _LOWER[data[at:end]]
        word = ~space[block]
        inner = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
        first = word.copy()
        first[1:] &= ~word[:-1]
        first[inner] = word[inner]
        last = word.copy()
        last[:-1] &= ~word[1:]
        last[inner - 1] = word[inner - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _tables(len(block) + 1)
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=total[1:])
        hashes.append(mix((total[ends] - total[begins]) * down[begins] + (ends - begins).astype(np.uint64)))
        starts.append(begins + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets, "left")


def word_bytes(texts: pa.Array, which: np.ndarray) -> list[bytes]:
    """The bytes of some words, given by their ascending places among those that ``word_hashes`` has hashed."""
    data, offsets = _text_buffer(texts)
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = False
    edge[offsets] = True
    word = np.append(~_SPACE[data], False)
    begins = np.flatnonzero(word & (edge | ~np.roll(word, 1)))[which]
    ends = np.flatnonzero(edge | ~word)
    ends = ends[np.searchsorted(ends, begins, "right")]
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(begins.tolist(), ends.tolist())]


def _block_end(data: np.ndarray, offsets: np.ndarray, at: int, space: np.ndarray) -> int:
    """The end of the next block: a text's end or white space, never inside a word."""
    end = at + BLOCK_BYTES
    if end >= len(data):
        return len(data)
    text_end = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    if text_end > at:
        return text_end
    next_text = int(offsets[np.searchsorted(offsets, end, "left")])
    while end < next_text:
        spaces = np.flatnonzero(space[data[end : min(end + BLOCK_BYTES, next_text)]])
        if len(spaces):
            return end + int(spaces[0])
        end += BLOCK_BYTES
    return next_text


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, repeats included.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words has none.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
    if not len(words):
        return np.zeros(0, np.uint64), out_bounds
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    factors = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
    for i in range(size):
        rolled += padded[i : i + len(words)] * factors[i]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[i] : bounds[i + 1]]
        rolled[bounds[i]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    keep = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    return mix(rolled[keep]), out_bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text with shingles and one column per seed.

    Two texts agree in a column with a probability equal to the Jaccard
    similarity of their shingle sets.
    """
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), len(seeds)), dtype=np.uint32)
    if not len(starts):
        return out
    for a in range(0, len(starts), 256):
        b = min(a + 256, len(starts))
        part = shingles[starts[a] : starts[b] if b < len(starts) else len(shingles)]
        cuts = starts[a:b] - starts[a]
        for j, seed in enumerate(seeds):
            x = (part ^ seed) * np.uint64(0xBF58476D1CE4E5B9)
            out[a:b, j] = np.minimum.reduceat((x >> np.uint64(32)).astype(np.uint32), cuts)
    return out
