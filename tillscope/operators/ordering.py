"""Ordered per-customer operators that stay balanced under a hot customer.

Numbering each customer's purchases in sale order is a window function, and
a plain ``Window.partitionBy("customer_id")`` would hand every row of the
hot customer - which may hold a third of all purchases - to one task.
Instead the rows are range-partitioned on the full order key
``(customer_id, sale_at, invoice_id, received_at)``.  The range partitioner
samples the whole key, so one customer's rows spread over as many
partitions as they need, each of bounded size.  Then:

1. the sorted partitions are checkpointed to the cluster's checkpoint
   folder, which fixes partition ids and row order and cuts the lineage, so
   a lost executor recomputes from reliable storage;
2. a window over ``(partition, customer)`` gives each row its place and
   running sum *within its partition* - every window group is bounded by a
   partition's size;
3. per partition, the count and sum of its last customer's rows are kept:
   at most one row per partition, so this table is bounded by the partition
   count and is safely broadcast;
4. a customer's rows in one partition are offset by the counts and sums of
   the same customer's rows in earlier partitions, read from that table.

Running sums are exact decimals (see :mod:`tillscope.functions.amounts`).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.amounts import SUM_TYPE
from tillscope.functions.dates import day_first_date, sale_timestamp

ORDER_KEY = ("sale_at", "invoice_id", "received_at")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the session's reliable checkpoint folder."""
    return df.checkpoint(eager=True)


def number_within_customer(
    rows: DataFrame, order=ORDER_KEY, amount: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Add ``seq`` (place within customer_id, from 1) and, with ``amount``, ``running``.

    ``rows`` must have a non-null ``customer_id`` and the ``order`` columns.
    Rows equal in customer and order take consecutive places in some order.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["customer_id", *order]
    ranged = rows.repartitionByRange(n, *key).sortWithinPartitions(*key)
    fixed = _checkpointed(ranged).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )

    chunk = Window.partitionBy("_pid", "customer_id").orderBy("_pos")
    local = fixed.withColumn("_lseq", F.row_number().over(chunk))
    if amount is not None:
        local = local.withColumn(
            "_lrun", F.sum(F.col(amount).cast(SUM_TYPE)).over(chunk.rowsBetween(Window.unboundedPreceding, 0))
        )

    # Only the first and the last customer of a partition can have rows in
    # others.  So this table has at most two rows per partition, whatever the
    # data, and one window over it gives what comes before each.
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if amount is not None:
        aggs.append(F.sum(F.col(amount).cast(SUM_TYPE)).alias("_sum"))
    chunks = fixed.groupBy("_pid", "customer_id").agg(*aggs)
    ends = chunks.groupBy("_pid").agg(F.min("customer_id").alias("_first"), F.max("customer_id").alias("_last"))
    edges = chunks.join(ends, "_pid").where((F.col("customer_id") == F.col("_first")) | (F.col("customer_id") == F.col("_last")))
    before = Window.partitionBy("customer_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(
        "_pid",
        "customer_id",
        F.sum("_cnt").over(before).alias("_ocnt"),
        *([F.sum("_sum").over(before).alias("_osum")] if amount is not None else []),
    )

    out = local.join(F.broadcast(carry), ["_pid", "customer_id"], "left")
    seq = (F.col("_lseq") + F.coalesce(F.col("_ocnt"), F.lit(0))).cast("int")
    result = out.withColumn("seq", seq)
    if amount is not None:
        running = F.col("_lrun") + F.coalesce(F.col("_osum"), F.lit(0).cast(SUM_TYPE))
        result = result.withColumn("running", running.cast("double"))
    return result.drop("_pid", "_pos", "_lseq", "_lrun", "_ocnt", "_osum")


def running_greatest(rows: DataFrame, key: str, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """``rows`` with ``greatest``: the greatest ``value`` of the row's ``key`` up to and with the row in ``order``.

    Nulls are passed over.  ``key`` is never null; it may be a struct.  Rows of
    one key are spread over as many partitions as they need, as in
    :func:`number_within_customer`.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    fixed = _checkpointed(ranged).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    own = F.max(value).over(Window.partitionBy("_pid", key).orderBy("_pos"))

    # At most two rows per partition, as above.
    chunks = fixed.groupBy("_pid", key).agg(F.max(value).alias("_top"))
    ends = chunks.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    edges = chunks.join(ends, "_pid").where((F.col(key) == F.col("_first")) | (F.col(key) == F.col("_last")))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select("_pid", key, F.max("_top").over(before).alias("_earlier"))
    out = fixed.withColumn("_own", own).join(F.broadcast(carry), ["_pid", key], "left")
    return out.withColumn("greatest", F.greatest("_own", "_earlier")).drop("_pid", "_pos", "_own", "_earlier")


def _keyed(purchases: DataFrame, parse, extra=()) -> DataFrame:
    sale_at = sale_timestamp(parse("date"), "time", midnight_default=True)
    rows = purchases.select("invoice_id", "customer_id", "received_at", sale_at.alias("sale_at"), *extra)
    return rows.where(F.col("customer_id").isNotNull() & F.col("sale_at").isNotNull())


def purchase_sequence(purchases: DataFrame, parse=day_first_date, partitions: int | None = None) -> DataFrame:
    """Number each customer's dated purchases in sale order.

    The sale instant is the day-first date at the row's time (00:00 when the
    time is missing or unreadable), in UTC; ties go by invoice_id, then
    received_at.  Needs ``invoice_id`` and ``received_at`` columns.
    """
    numbered = number_within_customer(_keyed(purchases, parse), partitions=partitions)
    return numbered.select("invoice_id", "customer_id", "received_at", "sale_at", "seq")


def running_spend_per_customer(
    purchases: DataFrame, parse=day_first_date, partitions: int | None = None
) -> DataFrame:
    """Each customer's cumulative spend after every dated purchase, in sale order."""
    numbered = number_within_customer(_keyed(purchases, parse, ["total"]), amount="total", partitions=partitions)
    return numbered.select(
        "invoice_id", "customer_id", "received_at", "seq", F.col("running").alias("running_total")
    )


def days_between_purchases(purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Per customer with two or more distinct sale dates: count, mean and longest gap.

    Purchases are first reduced to distinct (customer, date) pairs, so a
    customer's window holds at most one row per calendar day however many
    purchases it made; that bound comes from the calendar, not the data.
    """
    days = (
        purchases.select("customer_id", parse("date").alias("_d"))
        .where(F.col("customer_id").isNotNull() & F.col("_d").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("_d")
    gaps = days.withColumn("_gap", F.datediff("_d", F.lag("_d").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.min("_d").alias("_first"),
        F.max("_d").alias("_last"),
        F.max("_gap").alias("max_gap_days"),
    )
    return per.where(F.col("n_dates") >= 2).select(
        "customer_id",
        "n_dates",
        (F.datediff("_last", "_first") / (F.col("n_dates") - 1)).alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def unusual_purchases(purchases: DataFrame, partitions: int | None = None) -> DataFrame:
    """Purchases far above what the same customer usually spends, with the customer's quartiles.

    ``purchases`` has one row per ``invoice_id``; those with a customer and a
    total above 0 count.  ``q1`` and ``q3`` are the totals a quarter and three
    quarters up the customer's ordered purchases, and a purchase is unusual
    above ``q3 + 3 * (q3 - q1)``.  A customer with fewer than four has none.
    """
    rows = purchases.select("invoice_id", "customer_id", "total").where("customer_id IS NOT NULL AND total > 0")
    ordered = number_within_customer(rows, order=("total", "invoice_id"), partitions=partitions)
    sizes = ordered.groupBy("customer_id").agg(F.count("*").alias("n")).where("n >= 4")
    # Rounded up, in whole numbers.
    at = lambda quarters: F.col("seq") == F.floor((quarters * F.col("n") + 3) / 4)
    quartiles = ordered.join(sizes, "customer_id").where(at(1) | at(3)).groupBy("customer_id").agg(
        F.max(F.when(at(1), F.col("total"))).alias("q1"), F.max(F.when(at(3), F.col("total"))).alias("q3")
    )
    far = F.col("total") > F.col("q3") + 3 * (F.col("q3") - F.col("q1"))
    return ordered.join(quartiles, "customer_id").where(far).select("invoice_id", "customer_id", "total", "q1", "q3")
