"""Joins between shoppers and purchases on the exact customer id.

A purchase belongs to a shopper when ``customer_id`` equals ``person_id``
exactly: case and blanks count and null never matches.  One customer id can
hold a large share of all purchases, so:

* the pair join leaves the join strategy to Spark (broadcast when the
  shopper side is measured small, otherwise a shuffle join whose hot
  partitions adaptive execution splits);
* semi and anti joins first reduce the purchase side to its distinct ids,
  which partial aggregation does before the shuffle, so the hot id travels
  as one row per task instead of millions;
* the not-equal join is produced from counts, never by comparing pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.schemas import JOINED_COLUMNS, PURCHASE_COLUMNS, SHOPPER_COLUMNS


def match_condition(shoppers: DataFrame, purchases: DataFrame):
    """The exact-id match: ``person_id = customer_id``."""
    return shoppers["person_id"] == purchases["customer_id"]


def join_shoppers_purchases(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Inner join: one row per matching (shopper row, purchase row) pair.

    Keeps the seven shopper and thirteen purchase columns, both ids included.
    A person_id delivered k times matches each of its purchases k times.
    """
    return shoppers.join(purchases, match_condition(shoppers, purchases), "inner").select(
        [shoppers[c] for c in SHOPPER_COLUMNS] + [purchases[c] for c in PURCHASE_COLUMNS]
    )


def purchase_ids(purchases: DataFrame) -> DataFrame:
    """Distinct non-null customer ids that appear on purchases."""
    return purchases.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def shopper_ids(shoppers: DataFrame) -> DataFrame:
    """Distinct person ids of the shopper table."""
    return shoppers.select("person_id").where(F.col("person_id").isNotNull()).distinct()


def active_customers(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Shopper rows with at least one purchase; never repeated per purchase."""
    ids = purchase_ids(purchases)
    return shoppers.join(ids, shoppers["person_id"] == ids["customer_id"], "left_semi")


def inactive_customers(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Shopper rows with no purchase at all."""
    ids = purchase_ids(purchases)
    return shoppers.join(ids, shoppers["person_id"] == ids["customer_id"], "left_anti")


def known_purchases(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchase rows whose customer id matches some shopper; null ids dropped.

    Shopper ids go in as they are: removing repeats first would fix how the
    rows are dealt to tasks and keep Spark from splitting a hot customer.
    """
    ids = shoppers.select("person_id")
    return purchases.join(ids, purchases["customer_id"] == ids["person_id"], "left_semi")


def orphan_purchases(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchase rows whose customer id matches no shopper; null ids included."""
    ids = shoppers.select("person_id").where(F.col("person_id").isNotNull())
    return purchases.join(ids, purchases["customer_id"] == ids["person_id"], "left_anti")


def not_equal_multiplicity(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each shopper row with ``pairs``: purchases it pairs with under ``<>``.

    A shopper row pairs with every purchase whose customer id is non-null and
    differs from its person_id: all non-null purchases less its exact matches.
    Computed from one global count and per-id counts, so the cost is linear
    in the inputs even though the pairs are quadratic.
    """
    counted = purchases.where(F.col("customer_id").isNotNull())
    per_id = counted.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_matches"))
    # The overall count is one value, computed once as a scalar subquery.
    overall = counted.agg(F.count(F.lit(1))).scalar()
    with_matches = shoppers.join(per_id, shoppers["person_id"] == per_id["customer_id"], "left")
    pairs = F.when(
        F.col("person_id").isNotNull(), overall - F.coalesce(F.col("_matches"), F.lit(0))
    ).otherwise(F.lit(0))
    return with_matches.select(*[F.col(c) for c in shoppers.columns], pairs.alias("pairs"))


def not_equal_pair_count(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each shopper row with ``n_pairs``, how often :func:`join_not_equal` repeats it."""
    counted = not_equal_multiplicity(shoppers, purchases)
    return counted.select(*SHOPPER_COLUMNS, F.col("pairs").cast("bigint").alias("n_pairs"))


def count_not_equal_pairs(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Row count of :func:`join_not_equal` without producing its rows."""
    m = not_equal_multiplicity(shoppers, purchases)
    return m.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("n_rows"))


def _pair_shares(counted: DataFrame, partitions: int, least: int) -> DataFrame:
    """Each shopper row's ``pairs`` cut into at most ``partitions`` shares of ``_len`` pairs, of ``least`` or more."""
    size = F.greatest(F.ceil(F.col("pairs") / F.lit(partitions)), F.lit(least))
    shares = counted.where(F.col("pairs") > 0).withColumn("_size", size)
    numbers = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("pairs") / F.col("_size")) - 1)
    return shares.withColumn("_share", F.explode(numbers)).withColumn(
        "_len", F.least(F.col("_size"), F.col("pairs") - F.col("_share") * F.col("_size"))
    )


def join_not_equal(
    shoppers: DataFrame, purchases: DataFrame, block_size: int = 4096, partitions: int | None = None
) -> DataFrame:
    """Theta join on ``person_id <> customer_id``, keeping the shopper columns.

    Each shopper row appears once for every purchase with a different,
    non-null customer id.  Because only shopper columns are kept, the output
    is each shopper row repeated ``pairs`` times.  The repeats are cut into
    one share per task at most, so what is shuffled grows with the shoppers
    and not with the pairs; each task then expands its shares in blocks of
    at most ``block_size`` rows.
    The output is quadratic in size; use :func:`count_not_equal_pairs` when
    only its size is needed.
    """
    spark = SparkSession.getActiveSession() or shoppers.sparkSession
    n_parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    shares = _pair_shares(not_equal_multiplicity(shoppers, purchases), n_parts, block_size)
    spread = shares.repartition(n_parts, "person_id", "_share")
    numbers = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_len") / F.lit(block_size)) - 1)
    blocks = spread.withColumn("_block", F.explode(numbers))
    repeats = F.least(F.lit(block_size), F.col("_len") - F.col("_block") * F.lit(block_size)).cast("int")
    rows = blocks.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), repeats)))
    return rows.select(*SHOPPER_COLUMNS)
