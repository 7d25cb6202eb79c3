"""Ranking all documents for many search items at once.

Items of one benchmark have many terms in common, so a document's score for
one item repeats sums that belong to others.  Those shared sums are found
first: the pair of terms that most items hold together becomes a node, whose
value is the sum of both; nodes pair up with terms and other nodes in turn, as
long as two items share a pair.  The nodes form a graph in which every item is
the sum of a few of them.  Each document's partial scores are then computed
once, from the terms upwards, and every item picks up its own.

Scores are whole numbers below 2^53, so floating-point sums are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.shingles import word_hashes
from tillscope.llm.storage import written

#: Terms of the items that are searched together.
BLOCK_TERMS = 32_768
#: Pairs are sought among so many neighbouring terms of an item, in order of frequency.
PAIR_SPAN = 48
#: Documents whose partial scores are held at a time.
DOCS_AT_ONCE = 256


def shared_sums(items: list[set[int]], symbols: int) -> list[tuple[int, int]]:
    """Nodes that sum two earlier symbols each; replaces what items share by them.

    ``items`` hold numbers below ``symbols`` and are changed in place.  Node
    ``i`` of the result gets the number ``symbols + i``.
    """
    nodes: list[tuple[int, int]] = []
    holders: dict[int, set[int]] = {}
    for i, item in enumerate(items):
        for symbol in item:
            holders.setdefault(symbol, set()).add(i)
    while True:
        before = len(nodes)
        pairs: Counter[tuple[int, int]] = Counter()
        for item in items:
            shared = sorted((s for s in item if len(holders[s]) > 1), key=lambda s: (-len(holders[s]), s))
            spans = (shared[a : a + PAIR_SPAN] for a in range(0, len(shared), PAIR_SPAN))
            pairs.update((min(p), max(p)) for p in chain.from_iterable(combinations(span, 2) for span in spans))
        for (a, b), n in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
            if n < 2:
                break
            both = holders[a] & holders[b]
            if len(both) > 1:
                node = symbols + len(nodes)
                nodes.append((a, b))
                holders[node] = both
                holders[a], holders[b] = holders[a] - both, holders[b] - both
                for i in both:
                    items[i] -= {a, b}
                    items[i].add(node)
        if len(nodes) == before:
            return nodes


class SearchPlan:
    """The terms of a block of items and the graph of sums that leads to the items' scores."""

    def __init__(self, item_ids: list[int], item_terms: list[np.ndarray]):
        self.item_ids = np.array(item_ids, np.int64)
        self.terms, term = np.unique(np.concatenate(item_terms), return_inverse=True)
        # A repeated term is a symbol of its own for each time that an item has it.
        symbols: dict[tuple[int, int], int] = {}
        items: list[set[int]] = []
        at = 0
        for own in item_terms:
            times: Counter[int] = Counter()
            items.append(set())
            for t in term[at : at + len(own)].tolist():
                items[-1].add(symbols.setdefault((t, times[t]), len(symbols)))
                times[t] += 1
            at += len(own)
        self.term_of_symbol = np.array([t for t, _ in symbols])
        nodes = shared_sums(items, len(symbols))

        depth = [0] * len(symbols)
        for a, b in nodes:
            depth.append(1 + max(depth[a], depth[b]))
        self.size = len(depth)
        node_depth, pairs = np.array(depth[len(symbols) :], np.int64), np.array(nodes, np.int64).reshape(-1, 2)
        #: Nodes of equal depth, with the two symbols that each sums.
        self.steps = [
            (len(symbols) + at, pairs[at, 0], pairs[at, 1]) for at in (np.flatnonzero(node_depth == d) for d in range(1, max(depth) + 1))
        ]
        self.item_symbols = np.array([s for item in items for s in sorted(item)])
        self.item_starts = np.cumsum([0, *(len(item) for item in items[:-1])])

    def scores(self, values: np.ndarray) -> np.ndarray:
        """A row for each item and a column for each document, from a row of values for each term."""
        sums = np.empty((self.size, values.shape[1]))
        sums[: len(self.term_of_symbol)] = values[self.term_of_symbol]
        for node, a, b in self.steps:
            sums[node] = sums[a] + sums[b]
        return np.add.reduceat(sums[self.item_symbols], self.item_starts, axis=0)


def _term_places(terms: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the batch's documents hold the terms: document and term of each place; and each document's length."""
    hashes, bounds = word_hashes(batch["text"], letters_only=True)
    term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    places = np.flatnonzero(terms[term] == hashes)
    return np.searchsorted(bounds, places, "right") - 1, term[places], np.diff(bounds)


def _counts(plan: SearchPlan):
    """For each task: documents with a term, all their terms, and the documents that hold each term of the plan."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(plan.terms)
        total = np.zeros(n + 2, np.int64)
        for batch in batches:
            doc, term, lengths = _term_places(plan.terms, batch)
            total[:n] += np.bincount(np.unique(doc * n + term) % n, minlength=n)
            total[n:] += (lengths > 0).sum(), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 2)), pa.array(total)], ["place", "n"])

    return run


def _best(docs: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each row, equal ones by ascending document."""
    order = np.lexsort((docs, -scores), axis=1)[:, :top]
    return np.take_along_axis(docs, order, 1), np.take_along_axis(scores, order, 1)


def _ranked(plan: SearchPlan, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents of a task for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(plan.terms)
        docs, scores = np.zeros((len(plan.item_ids), top), np.int64), np.zeros((len(plan.item_ids), top))
        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                doc, term, lengths = _term_places(plan.terms, batch)
                length = 100 - 25 + 25 * lengths * n_docs // n_terms
                place, times = np.unique(term * batch.num_rows + doc, return_counts=True)
                values = np.zeros((n, batch.num_rows))
                values.ravel()[place] = weights[place // batch.num_rows] * (
                    1_000_000_000 * times // (1000 * times + 12 * length[place % batch.num_rows])
                )
                new = plan.scores(values)
                rising = np.flatnonzero((new.max(axis=1) >= scores[:, -1]) & (new.max(axis=1) > 0))
                ids = np.broadcast_to(batch["doc_id"].to_numpy(), (len(rising), batch.num_rows))
                docs[rising], scores[rising] = _best(np.hstack([docs[rising], ids]), np.hstack([scores[rising], new[rising]]), top)
        item, rank = np.nonzero(scores > 0)
        columns = [item.astype(np.int64), plan.item_ids[item], docs[item, rank], scores[item, rank].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "item_id", "doc_id", "score"])

    return run


def _blocks(items: DataFrame) -> Iterator[SearchPlan]:
    """Search plans for blocks of items of bounded size."""
    ids: list[int] = []
    terms: list[np.ndarray] = []
    for row in items.toLocalIterator():
        own, _ = word_hashes(pa.array([row.text], pa.string()), letters_only=True)
        if len(own):
            ids.append(row.item_id)
            terms.append(own)
        if sum(map(len, terms)) >= BLOCK_TERMS:
            yield SearchPlan(ids, terms)
            ids, terms = [], []
    if ids:
        yield SearchPlan(ids, terms)


def search_items(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best of ``docs(doc_id, text)`` for each item.

    Terms are runs of letters, digits and non-ASCII characters, A to Z in lower
    case.  A document scores for each of the item's terms, repeats included, by
    the term's rarity, its occurrences in the document and the document's
    length.  Equal scores rank by ascending ``doc_id``; documents without any
    of the terms are left out.  Rows of ``docs`` or ``items(item_id, text)``
    without an id take no part; null and empty texts have no terms.  Repeated
    documents rank one after the other, and repeated items have a ranking each.

    Items go out in blocks of bounded size; the documents are read twice for
    each block.
    """
    spark = docs.sparkSession
    typed = lambda df, key: df.select(F.col(key).cast("bigint").alias(key), F.col("text").cast("string").alias("text")).where(F.col(key).isNotNull())
    texts = typed(docs, "doc_id")
    out = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for plan in _blocks(typed(items, "item_id")):
        counted = texts.mapInArrow(_counts(plan), "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
        counts = np.zeros(len(plan.terms) + 2, np.int64)
        for row in counted.collect():  # a number for each term of the block
            counts[row.place] = row.n
        *holding, n_docs, n_terms = counts.tolist()
        if not n_docs:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], np.int64)
        found = texts.mapInArrow(_ranked(plan, weights, n_docs, n_terms, top), "item bigint, item_id bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        out = out.unionByName(written(ranked.select("item_id", "rank", "doc_id", "score")))
    return out
