"""Benchmark items that stand inside documents.

An item is short and a document may be long, so the question is not how
similar the two are but how much of the item the document contains.  Their
MinHash sketches keep all shingles whose hash lies below a bound.  Whatever the
sizes, such sketches share as large a part of the item's sketch as the document
contains of the item.

The bound follows the item's size.  Items are partitioned by the number of
their shingles, each partition with twice the size of the one before.  Small
items keep all their shingles, larger ones a half, a quarter and so on, so that
every sketch has about as many.  Each document is sketched once for each
partition and looked up there.  What the sketches find is then compared on the
full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.shingles import parts, shingle_hashes, word_hashes
from tillscope.llm.storage import written

#: Shingles that an item keeps in its sketch at least, on average.  With 80% of
#: an item in a document, the chance that they share none is below 1e-11.
SKETCH = 32
#: Shingles of benchmark items sent to the executors at a time.
BLOCK_SHINGLES = 4_000_000

#: Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_SCHEMA = "doc_id bigint, item_id bigint, n_shared bigint, n_item_shingles bigint, containment double"


def _text(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).cast("bigint").alias(key), F.col("text").cast("string").alias("text")).where(F.col(key).isNotNull())


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and where each text's words start and end."""
    if pc.any(pc.match_substring_regex(texts, _UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return word_hashes(texts, letters_only=True)


class _Partition:
    """The sketches of items of similar size, by shingle."""

    def __init__(self, halvings: int, items: list[tuple[int, np.ndarray]]):
        self.bound = np.uint64((1 << (64 - halvings)) - 1)
        self.items = items
        sketches = [shingles[shingles <= self.bound] for _, shingles in items]
        shingles, owners = np.concatenate(sketches), np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]
        # A whole sketch tells how much is shared; a part of it only that something is.
        self.sizes = np.array([len(shingles) for _, shingles in items])
        self.whole = not halvings
        # A first look by the hash's leading bits spares most shingles the search.
        self.marked = np.zeros(1 << 20, dtype=bool)
        self.marked[(self.shingles >> np.uint64(44)).astype(np.int64)] = True

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """Documents and items of the partition whose sketches share enough."""
        places = np.flatnonzero((shingles <= self.bound) & self.marked[(shingles >> np.uint64(44)).astype(np.int64)])
        first = np.searchsorted(self.shingles, shingles[places], "left")
        times = np.searchsorted(self.shingles, shingles[places], "right") - first
        docs = np.repeat(np.searchsorted(bounds, places, "right") - 1, times)
        at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = np.unique(docs * len(self.shingles) + at)
        pairs, n = np.unique(shared // max(len(self.shingles), 1) * len(self.items) + self.owners[shared % max(len(self.shingles), 1)], return_counts=True)
        doc, item = np.divmod(pairs, len(self.items))
        enough = n >= threshold * self.sizes[item] - 1e-9 if self.whole else n > 0
        return zip(doc[enough].tolist(), item[enough].tolist())


def _blocks(benchmark: DataFrame, words: int) -> Iterator[dict[int, list[_Partition]]]:
    """Partitions of items for each shingle length, in blocks of bounded size."""
    block: defaultdict[tuple[int, int], list[tuple[int, np.ndarray]]] = defaultdict(list)
    size = 0

    def partitions() -> dict[int, list[_Partition]]:
        out: defaultdict[int, list[_Partition]] = defaultdict(list)
        for (length, halvings), items in sorted(block.items()):
            out[length].append(_Partition(halvings, items))
        return dict(out)

    for row in benchmark.toLocalIterator():
        hashes, bounds = _words(pa.array([row.text], pa.string()))
        if len(hashes):
            length = min(words, len(hashes))
            shingles = np.unique(shingle_hashes(hashes, bounds, length)[0])
            block[length, max(0, (len(shingles) // SKETCH).bit_length() - 1)].append((row.item_id, shingles))
            size += len(shingles)
        if size >= BLOCK_SHINGLES:
            yield partitions()
            block.clear()
            size = 0
    if block:
        yield partitions()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """A row for each document and item of which it holds at least ``threshold``.

    ``containment`` is the share of the item's distinct ``words``-word shingles
    that ``docs(doc_id, text)`` has anywhere in the whole text.  Case (of A to
    Z) and ASCII punctuation do not matter; characters of scripts without
    spaces count as words.  An item with fewer words is one shingle, found
    wherever these words follow each other.  Items and documents without words,
    and rows without an id, give nothing; repeated documents give a row each,
    and so do benchmark rows with one ``item_id``.  Benchmarks of any size work:
    the documents are read once for each block of items.
    """
    texts = _text(docs, "doc_id")
    out = docs.sparkSession.createDataFrame([], _SCHEMA)
    for block in _blocks(_text(benchmark, "item_id"), words):
        out = out.unionByName(written(texts.mapInArrow(_search(block, threshold), _SCHEMA)))
    return out


def _search(block: dict[int, list[_Partition]], threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            hashes, starts = _words(batch["text"])
            rows = []
            for length, partitions in block.items():
                shingles, bounds = shingle_hashes(hashes, starts, length)
                held: dict[int, np.ndarray] = {}
                for partition in partitions:
                    for doc, item in partition.candidates(shingles, bounds, threshold):
                        if doc not in held:
                            held = {doc: np.unique(shingles[bounds[doc] : bounds[doc + 1]])}
                        item_id, wanted = partition.items[item]
                        n = int(np.isin(wanted, held[doc], assume_unique=True).sum())
                        if n >= threshold * len(wanted) - 1e-9:
                            rows.append((batch["doc_id"][doc].as_py(), item_id, n, len(wanted), n / len(wanted)))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.float64()]
            names = ["doc_id", "item_id", "n_shared", "n_item_shingles", "containment"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run
