"""Near-duplicate documents, found with a locality-sensitive hashing forest.

Every document becomes the set of its word shingles.  Documents with equal
sets form one class, and only one member per class goes on.  A forest of
sorted orders, each by another selection of MinHash values, then brings
similar documents next to each other: a document's candidates are its nearest
neighbours in each order that share a long enough prefix.  In a sorted order
the neighbours are those with the longest common prefix, so the depth adapts
to how crowded a region is.  All candidates are confirmed on their full sets.

In crowded regions, such as thousands of edited copies of one text, a
document's only link may be to a copy that is not its neighbour.  A second
pass therefore compares each document of such a region with the region's
best-linked documents, unless both are already in one component.  What then
still stands outside its region's largest component is looked up by its rarest
shingles.  That pass misses nothing: a similar document lacks so few of the
shingles that it must hold one of those looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.components import connected_components, merged_components
from tillscope.llm.shingles import mix, parts, shingle_hashes, signatures, word_hashes
from tillscope.llm.storage import stored, written

TREES = 24
#: MinHash values that neighbours must share at least.
LEAST_DEPTH = 4
#: Further values that only order the documents of a crowded region.
MORE_DEPTH = 8
#: Regions with more neighbours of a document than these are crowded.
NEIGHBOURS = 4
#: Best-linked documents of a crowded region with which all others are compared.
HUBS = 4

_SEEDS = mix(np.arange(1, TREES * LEAST_DEPTH + 1, dtype=np.uint64))


def _distinct(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            shingles, bounds = shingle_hashes(*word_hashes(batch["text"]), words)
            sets = _distinct(shingles, bounds)
            values = iter(signatures(shingles, bounds, _SEEDS))
            keys = [[int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[0], pa.int64()),
                    pa.array(keys[1], pa.int64()),
                    pa.array([next(values).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "key1", "key2", "signature"],
            )

    return run


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document once per tree, with its label: the prefix to share, then the deeper values."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, len(_SEEDS))
        for tree in range(TREES):
            at = (tree * LEAST_DEPTH + np.arange(LEAST_DEPTH + MORE_DEPTH)) % len(_SEEDS)
            own = mix(values[:, at[:LEAST_DEPTH]].astype(np.uint64) + np.arange(LEAST_DEPTH, dtype=np.uint64) * np.uint64(1 << 40))
            prefix = mix(own.sum(axis=1, dtype=np.uint64) + np.uint64(tree)).view(np.int64)
            deeper = (values[:, at[LEAST_DEPTH:]] & 0xFF).astype(np.uint64)
            rest = (deeper << (np.arange(MORE_DEPTH, dtype=np.uint64)[::-1] * np.uint64(8))).sum(axis=1, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(rest), batch["doc_id"]], ["region", "rest", "doc_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of a sorted order, and the documents of crowded regions (``b`` null)."""
    back = NEIGHBOURS + 1
    region, doc, place = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        old = len(region)
        region = np.concatenate([region, batch["region"].to_numpy()])
        doc = np.concatenate([doc, batch["doc_id"].to_numpy()])
        # The place of each row in its run of equal prefixes, over batch borders.
        index = np.arange(len(region))
        begins = np.concatenate([[True], region[1:] != region[:-1]])
        first = np.maximum.accumulate(np.where(begins, index, 0))
        place = np.concatenate([place, np.zeros(len(region) - old, np.int64)])
        place = index - first + np.where(first == 0, place[0] if old else 0, 0)
        out_region, out_a, out_b = [], [], []
        for step in range(1, back):
            at = index[max(old, step) :]
            # All pairs of a small region; in a crowded one, mostly the closest neighbour.
            at = at[(place[at] >= step) & ((step == 1) | (place[at] <= NEIGHBOURS))]
            out_region.append(region[at])
            out_a.append(np.minimum(doc[at], doc[at - step]))
            out_b.append(np.maximum(doc[at], doc[at - step]))
        fresh = index[old:]
        crowded = fresh[place[fresh] >= back]
        filled = fresh[place[fresh] == back]
        crowded = np.concatenate([crowded, *(filled - step for step in range(1, back + 1))])
        n = sum(map(len, out_a))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([*out_region, region[crowded]])),
                pa.array(np.concatenate([*out_a, doc[crowded]])),
                pa.array(np.concatenate([*out_b, doc[crowded]]), mask=np.arange(n + len(crowded)) >= n),
            ],
            ["region", "a", "b"],
        )
        region, doc, place = region[-back:], doc[-back:], place[-back:]


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            sets = _distinct(*shingle_hashes(*word_hashes(batch["text"]), words))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, values)], ["doc_id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def _outside(members: DataFrame) -> DataFrame:
    """Documents of ``members(region, doc_id, part)`` that are not in their region's largest component."""
    sizes = members.groupBy("region", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("region").agg(F.max(F.struct("n", "part")).alias("m")).select("region", F.col("m.part").alias("main"))
    return members.join(largest, "region").where("part <> main").select("doc_id").distinct()


def rare_shingle_pairs(some: DataFrame, others: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document of ``some`` with all of ``others`` that may be similar enough.

    Two similar sets share a least number of shingles, which follows from
    their sizes.  With all shingles ordered from rare to common, the first that
    two sets share must stand early enough in both to leave that many, so only
    the rarest of each set are looked up and found.  Sets that share too few
    shingles with all others together drop out as well.  ``others(doc_id, part)``
    includes ``some(doc_id)``; documents of one ``part`` are not paired.
    """
    spread = lambda ids: sets.join(ids, "doc_id").select(*ids.columns, F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = written(spread(others).join(spread(some).select("shingle").distinct(), "shingle", "left_semi"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")

    # How many shingles a set has from this one on, in the order from rare to common.
    left = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("holders"), F.desc("shingle")))
    rarest = held.join(holders, "shingle").select("doc_id", "part", "n", "shingle", left.alias("left"))
    rarest = rarest.where(100 * F.col("left") >= percent * F.col("n"))
    rarest = written(rarest.join(some.withColumn("sought", F.lit(True)), "doc_id", "left").fillna(False, "sought"))
    looked_up = rarest.where("sought").select("shingle", F.col("doc_id").alias("one"), F.col("part").alias("part_one"), F.col("n").alias("n_one"), F.col("left").alias("left_one"))
    once = (F.col("one") < F.col("doc_id")) | (~F.col("sought") & (F.col("one") > F.col("doc_id")))
    enough = (100 + percent) * F.least("left", "left_one") >= percent * (F.col("n_one") + F.col("n"))
    found = looked_up.join(rarest.withColumnRenamed("shingle", "same"), (F.col("shingle") == F.col("same")) & (F.col("part_one") != F.col("part")) & once & enough)
    return found.select(F.least("one", "doc_id").alias("a"), F.greatest("one", "doc_id").alias("b")).distinct()


def _apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs whose documents are in different components."""
    part_of = lambda side, name: parts.select(F.col("node").alias(side), F.col("component").alias(name))
    return (
        pairs.join(part_of("a", "part_a"), "a", "left")
        .join(part_of("b", "part_b"), "b", "left")
        .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` per cent.  Documents that
    links connect share a ``component_id``, the smallest ``doc_id`` among them,
    and only that document is ``kept``.  A text with fewer words counts as one
    shingle.  Null, empty and blank texts have no shingles, are linked with
    nothing and kept.  Repeated rows stay, with equal results; rows without a
    ``doc_id`` are kept and have no component.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(
        docs.mapInArrow(_fingerprints(words), "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, signature binary")
    )
    key = ["key1", "key2", "n_shingles"]
    named = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(named.groupBy(*key).agg(F.min(F.struct("doc_id", "signature")).alias("m")).select(*key, "m.*"))

    rows = classes.select("doc_id", "signature").mapInArrow(_orders, "region bigint, rest bigint, doc_id bigint")
    orders = rows.repartitionByRange("region", "rest", "doc_id").sortWithinPartitions("region", "rest", "doc_id")
    found = stored(orders.mapInArrow(_neighbours, "region bigint, a bigint, b bigint"))
    pairs = found.where("b IS NOT NULL").select("a", "b").distinct()
    crowded = found.where("b IS NULL").select("region", F.col("a").alias("doc_id"))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(
        docs.join(wanted, "doc_id", "left_semi")
        .mapInArrow(_shingle_sets(words), "doc_id bigint, shingles array<bigint>")
        .dropDuplicates(["doc_id"])
    )
    links = written(_confirmed(pairs, sets, percent))
    parts = connected_components(links)

    # The best-linked documents of each quarter of a region, found without gathering the region.
    degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
    best = F.max(F.struct("degree", (-F.col("doc_id")).alias("first"))).alias("m")
    quarters = crowded.join(degrees, "doc_id").groupBy("region", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS)).alias("quarter")).agg(best)
    hubs = quarters.select("region", (-F.col("m.first")).alias("hub"))
    spokes = crowded.join(hubs, "region").where("doc_id <> hub")
    spokes = spokes.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    merged = merged_components(parts, _confirmed(_apart(spokes, parts), sets, percent))

    members = crowded.join(merged.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.select("region", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    outside = written(_outside(members))
    rare = rare_shingle_pairs(outside, members.select("doc_id", "part").distinct(), sets, percent)
    merged = merged_components(merged, _confirmed(rare, sets, percent))

    by_class = classes.join(merged, F.col("doc_id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "doc_id").alias("of_class")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("of_class", "doc_id"))
    return (
        prints.join(by_class, key, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
