"""Shards along a Hilbert curve, so that files hold few values of every dimension.

Each metadata dimension is cut into cells with about equally many rows.  The
cells of all dimensions together are a point in a grid, and a Hilbert curve
passes through all points so that close positions on it are close in every
dimension.  Rows in curve order, cut into runs of equal length, give files
whose minima and maxima rule most of them out for a filter on any dimension.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.storage import stored

#: Each dimension has 2 to this power cells.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points given as rows of cell numbers."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    # Undo the curve's rotations and reflections from the coarsest level down.
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            inverted = (x[i] & level) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0]) ^ swapped
            x[i] ^= swapped
        level >>= 1
    # From a Gray code over the dimensions to plain numbers.
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flips ^= np.where(x[n - 1] >> b & 1, (1 << b) - 1, 0)
    x ^= flips
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> b & 1)
    return out


def _number(df: DataFrame, name: str) -> Column:
    """A number in which equal values stay together: text by its hash, the rest in its order."""
    if dict(df.dtypes)[name] == "string":
        return F.xxhash64(name).cast("double")
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def curve_shards(rows: DataFrame, key: str, dimensions: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in the shard.

    Shards are runs along the curve over ``dimensions``; their row counts
    differ by one at most.  Ties go by ``key``, then by all other columns, so
    the result does not depend on the order of the input; rows that are equal
    in every column get places next to each other.  Nulls form a cell of their
    own kind.  ``rows`` should hold only what the shard list needs, not texts:
    it is sorted as a whole.
    """
    if len(dimensions) * bits > 62:
        raise ValueError("too many dimensions for the number of bits")
    kept = rows.columns
    numbers = [_number(rows, d) for d in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*(F.percentile_approx(n, steps, 10_000) for n in numbers)).first()
    bounds = [np.array(c if c is not None else []) for c in cuts]

    @F.pandas_udf("bigint")
    def place(points: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(b, points.iloc[:, i].to_numpy(), "right") for i, b in enumerate(bounds)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    order = ["_curve", key, *(c for c in kept if c != key)]
    placed = stored(rows.select(*kept, place(F.struct(*(n.alias(f"d{i}") for i, n in enumerate(numbers)))).alias("_curve")))
    ranged = placed.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ranged = stored(ranged)
    # One row per partition.
    parts = ranged.groupBy("_part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"), F.sum("n").over(Window.partitionBy()).alias("_all"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    ranked = ranged.withColumn("_rank", within).join(firsts, "_part").withColumn("_rank", F.col("_first") + F.col("_rank"))
    shard = F.floor(F.col("_rank") * shards / F.col("_all")).cast("int")
    start = F.ceil(shard * F.col("_all") / F.lit(shards))
    return ranked.select(*kept, shard.alias("shard"), (F.col("_rank") - start).cast("bigint").alias("slot"))
