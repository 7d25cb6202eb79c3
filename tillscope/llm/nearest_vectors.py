"""The exact best matches of each query vector among all vectors.

Vectors belong to the nearest of a few pivots.  For every pivot's group, a
summary holds how far its vectors lie from the pivot.  That bounds any score:
the inner product of a query with a vector differs from that with the vector's
pivot by at most the query's length times the distance.  A query therefore has
scores that its best matches reach for certain, and groups that cannot reach
them.  It is copied only to groups that can, and each group finds its own best
matches.  Large groups are split into blocks of bounded size.

Queries are the smaller side, so they are what is copied; every vector is
shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the groups form around.
PIVOTS = 32
#: Vectors that one block holds, about.
BLOCK_ROWS = 65_536
#: Scores computed at a time.
SCORES_AT_ONCE = 1 << 22

_PACKED = "block int, query boolean, ids binary, width int, vectors binary"


def _pack(ids: np.ndarray, vectors: np.ndarray) -> tuple[bytes, int, bytes]:
    """Ids, bytes for each component, and the components in as few bytes as they need."""
    width = next(w for w in (2, 4, 8) if w == 8 or np.abs(vectors).max(initial=0) < 1 << (8 * w - 1))
    return ids.astype("<i8").tobytes(), width, vectors.astype(f"<i{width}").tobytes()


def _unpack(ids: bytes, width: int, vectors: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, f"<i{width}").reshape(len(ids), size).astype(np.int64)


def _whole_numbers(batch: pa.RecordBatch, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled whole components of the batch's usable vectors."""
    lists = batch["embedding"]
    lengths = np.where(lists.is_valid(), lists.value_lengths().fill_null(0), 0)
    x = np.zeros((len(lists), size))
    x[np.arange(size) < lengths[:, None]] = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    usable = np.isfinite(x).all(axis=1) & np.asarray(lists.is_valid()) & np.asarray(batch["vec_id"].is_valid())
    ids = batch["vec_id"].fill_null(0).to_numpy(zero_copy_only=False)
    return ids[usable], np.floor(scale * x[usable]).clip(-(2.0**62), 2.0**62).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; fast ones where floating-point numbers can hold them."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


class _Groups:
    """Pivots, and what is known of the groups around them."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots.astype(float)
        self.half_squares = (self.pivots**2).sum(axis=1) / 2

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector, and the distance."""
        group = (vectors @ self.pivots.T - self.half_squares).argmax(axis=1)
        return group, np.sqrt(((vectors - self.pivots[group]) ** 2).sum(axis=1))

    def summarise(self, rows: list, top: int) -> None:
        """Take in ``(cell, n, farthest, nearest)`` of each group; ``nearest`` has its shortest distances."""
        self.farthest = np.zeros(len(self.pivots))
        self.nearest = np.full((len(self.pivots), top), np.inf)
        self.blocks = np.zeros(len(self.pivots), np.int64)
        for row in rows:
            self.farthest[row.cell] = row.farthest
            self.nearest[row.cell, : len(row.nearest)] = row.nearest
            self.blocks[row.cell] = -(-row.n // BLOCK_ROWS)
        self.first_block = np.cumsum(self.blocks) - self.blocks

    def reachable(self, queries: np.ndarray) -> np.ndarray:
        """For each query and group, whether the group may hold one of the query's best matches."""
        near = queries @ self.pivots.T
        length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))[:, None]
        known = np.isfinite(self.nearest)
        certain = np.where(known, near[:, :, None] - length[:, :, None] * np.where(known, self.nearest, 0), -np.inf).reshape(len(queries), -1)
        top = self.nearest.shape[1]
        least = np.partition(certain, -top, axis=1)[:, -top, None]
        # A little slack for rounded square roots.
        return (near + length * self.farthest) * (1 + 1e-9 * np.sign(near)) + 1e-6 * (length + 1) >= least


def _packets(groups: _Groups, size: int, scale: int, query: bool):
    """The vectors that go to each block, packed; queries go to all blocks that they need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = _whole_numbers(batch, size, scale)
            if query:
                needed = np.repeat(groups.reachable(vectors), groups.blocks, axis=1)
                members = [(block, np.flatnonzero(needed[:, block])) for block in range(needed.shape[1])]
            else:
                group, _ = groups.of(vectors)
                spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                block = groups.first_block[group] + spread % groups.blocks[group]
                members = [(b, np.flatnonzero(block == b)) for b in np.unique(block)]
            rows = [(block, query, *_pack(ids[at], vectors[at])) for block, at in members if len(at)]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int32(), pa.bool_(), pa.binary(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "query", "ids", "width", "vectors"])

    return run


def _summaries(groups: _Groups, size: int, scale: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray, float]] = {}
        for batch in batches:
            group, distance = groups.of(_whole_numbers(batch, size, scale)[1])
            for g in np.unique(group).tolist():
                own = distance[group == g]
                n, nearest, farthest = found.get(g, (0, np.zeros(0), 0.0))
                found[g] = (n + len(own), np.sort(np.concatenate([nearest, own]))[:top], max(farthest, own.max()))
        rows = [{"cell": g, "n": n, "farthest": far, "nearest": near.tolist()} for g, (n, near, far) in found.items()]
        schema = pa.schema([("cell", pa.int32()), ("n", pa.int64()), ("farthest", pa.float64()), ("nearest", pa.list_(pa.float64()))])
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, top: int) -> pa.RecordBatch:
    """The best matches of each query in one block."""
    found = []
    step = max(1, SCORES_AT_ONCE // len(ids))
    for start in range(0, len(query_ids), step):
        own = query_ids[start : start + step]
        scores = _products(queries[start : start + step], vectors)
        others = own[:, None] != ids
        scores = np.where(others, scores, np.iinfo(np.int64).min)
        least = np.partition(scores, -min(top, len(ids)), axis=1)[:, -min(top, len(ids)), None]
        row, column = np.nonzero((scores >= least) & others)
        score = scores[row, column]
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found.append([x[rank < top] for x in (own[row], ids[column], score)])
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _matches(size: int, top: int):
    """Solve one block after the other: its vectors come first, then the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, block = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != at:
                    at, parts, block = row["block"], [], None
                packet = _unpack(row["ids"], row["width"], row["vectors"], size)
                if not row["query"]:
                    parts.append(packet)
                    continue
                if block is None:
                    block, parts = [np.concatenate(x) for x in zip(*parts)], []
                yield _best(*block, *packet, top)

    return run


def best_matches(queries: DataFrame, vectors: DataFrame, top: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` best of ``vectors`` for each of ``queries``.

    Both have ``(vec_id, embedding)``.  Components become whole numbers,
    ``floor(scale * x)``, and the score is the inner product, highest first and
    equal ones by ascending ``vec_id``.  A query does not find rows with its own
    ``vec_id``.  Vectors that are null, have no id or hold null or non-finite
    components take no part.  Missing components at the end count as zeros.
    Repeated vectors are all found; of several queries with one id, the one
    that sorts first counts.
    """
    pick = lambda df: df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = pick(vectors)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    queries = pick(queries).where(sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    longest = [df.agg(F.max(F.size("embedding"))).first()[0] or 0 for df in (vectors, queries)]
    size = max(1, *longest)

    some = vectors.where(sound & F.col("vec_id").isNotNull()).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    if not some:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = pa.RecordBatch.from_pylist([r.asDict() for r in some], pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]))
    groups = _Groups(np.unique(_whole_numbers(sample, size, scale)[1], axis=0))

    # One more than asked for, as a query may find itself.
    counted = vectors.mapInArrow(_summaries(groups, size, scale, top + 1), "cell int, n bigint, farthest double, nearest array<double>")
    nearest = F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, top + 1)
    summary = counted.groupBy("cell").agg(F.sum("n").alias("n"), F.max("farthest").alias("farthest"), nearest.alias("nearest"))
    groups.summarise(summary.collect(), top + 1)  # a row for each pivot

    packets = vectors.mapInArrow(_packets(groups, size, scale, False), _PACKED).union(queries.mapInArrow(_packets(groups, size, scale, True), _PACKED))
    dealt = packets.repartition("block").sortWithinPartitions("block", "query")
    found = dealt.mapInArrow(_matches(size, top), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
