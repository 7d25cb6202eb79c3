"""Bringing the stored tables up to date from delivered files.

Each job makes one current row per key.  What the files deliver replaces the
stored row whole, and the last delivery counts.  Both sides are reduced to one
row per key with aggregates that combine within tasks before the shuffle, so a
key that comes very often is no burden.  Run again on its own result with the
same files, a job changes nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.amounts import decimal_sum
from tillscope.functions.dates import day_first_date
from tillscope.operators.conform import conform_purchases
from tillscope.operators.joins import shopper_ids
from tillscope.schemas import PURCHASE_COLUMNS, SHOPPER_COLUMNS


def _current(stored: DataFrame, delivered: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key of ``stored(key, row)`` and ``delivered(key, row)``; delivered rows go first."""
    theirs = delivered.withColumnRenamed("row", "_delivered")
    both = stored.join(theirs, key, "full").withColumn("_row", F.coalesce("_delivered", "row"))
    return both.select(key, *[F.col("_row")[c].alias(c) for c in columns])


def purchase_ledger(purchases: DataFrame, feed: DataFrame, resent: DataFrame) -> DataFrame:
    """One current row per invoice: ``invoice_id`` and the thirteen conformed columns.

    ``purchases`` is the stored table with ``received_at``; ``feed`` and
    ``resent`` are rows of :func:`tillscope.sources.feeds.load_invoices`.  An
    invoice takes its last delivered row: re-sent files come after the first
    delivery, files go by name and lines by number.  An invoice that no file
    delivers takes its stored row received last; of several, the one whose
    columns sort first, nulls before values.
    """
    lines = feed.withColumn("_sent", F.lit(1)).union(resent.withColumn("_sent", F.lit(2)))
    last = F.max_by(F.struct(*PURCHASE_COLUMNS), F.struct("_sent", "file_name", "line_no"))
    delivered = lines.groupBy("invoice_id").agg(last.alias("row"))

    age = (-F.unix_micros("received_at")).alias("_age")
    known = conform_purchases(purchases, keep=("invoice_id", "received_at"))
    latest = known.groupBy("invoice_id").agg(F.min(F.struct(age, *PURCHASE_COLUMNS)).alias("_first"))
    stored = latest.select("invoice_id", F.struct(*[F.col("_first")[c].alias(c) for c in PURCHASE_COLUMNS]).alias("row"))
    return _current(stored, delivered, "invoice_id", PURCHASE_COLUMNS)


def shopper_master(shoppers: DataFrame, delivered: DataFrame) -> DataFrame:
    """One current conformed row per ``person_id``.

    ``delivered`` has ``file_name`` and ``line_no`` besides the shopper columns;
    a person takes the last delivered row whole, with its nulls and defaults.
    Others take their stored row; of several, the one whose columns sort first,
    nulls after values.  Delivered rows without an id are left out.
    """
    columns = [c for c in SHOPPER_COLUMNS if c != "person_id"]
    last = F.max_by(F.struct(*columns), F.struct("file_name", "line_no"))
    theirs = delivered.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(last.alias("row"))
    nulls_last = F.min(F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in columns]))
    ours = shoppers.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(nulls_last.alias("_first"))
    ours = ours.select("person_id", F.struct(*[F.col("_first")[c]["value"].alias(c) for c in columns]).alias("row"))
    return _current(ours, theirs, "person_id", columns)


def _same(columns: list[str], prefix: str) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(prefix + c))
    return same


def feed_purchase_changes(delivered: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct delivered invoices that equal no stored row, marked ``new`` or ``changed``.

    Both have ``invoice_id`` and the thirteen conformed columns.  Rows are
    compared in all fourteen, null equal to null, text as written and numbers
    by value.  A row is ``new`` when no stored row has its invoice.
    """
    columns = ["invoice_id", *PURCHASE_COLUMNS]
    candidates = delivered.select(*columns).distinct()
    # Only stored rows of delivered invoices matter.
    near = purchases.select(*columns).join(candidates.select("invoice_id").distinct(), "invoice_id", "left_semi")
    known = near.select([F.col(c).alias(f"_p_{c}") for c in columns])
    differing = candidates.join(known, _same(columns, "_p_"), "left_anti")
    ids = known.select(F.col("_p_invoice_id").alias("_known_id")).distinct()
    marked = differing.join(ids, F.col("invoice_id") == F.col("_known_id"), "left")
    return marked.select(*columns, F.when(F.col("_known_id").isNull(), "new").otherwise("changed").alias("status"))


def account_for_purchases(received: DataFrame, rejected: DataFrame, current: DataFrame, shoppers: DataFrame) -> DataFrame:
    """What became of every purchase row received: rows and spend per ``source`` and ``outcome``.

    ``received`` holds the readable rows with ``source`` (``purchases``,
    ``feed_lines`` or ``resent_lines``), ``invoice_id`` and ``total``, and
    ``rejected`` the ``source`` of each unreadable line.  ``current`` is the
    :func:`purchase_ledger` made of them, ``shoppers`` the :func:`shopper_master`.
    A row is ``rejected``, ``replaced`` by another row of its invoice, without a
    shopper (``no_shopper``), without a sale date (``no_date``) or ``counted``.
    """
    # An invoice's current row comes from the last source that delivered it.
    place = F.when(F.col("source") == "resent_lines", 2).when(F.col("source") == "feed_lines", 1)
    sent = received.where(place.isNotNull()).groupBy("invoice_id").agg(F.max_by("source", place).alias("sent"))
    rows = current.join(sent, "invoice_id", "left").select(
        F.coalesce("sent", F.lit("purchases")).alias("source"),
        "customer_id",
        day_first_date("date").isNotNull().alias("dated"),
        "total",
    )
    # A customer's rows shrink to a few before they meet the shoppers.
    per_id = rows.groupBy("source", "customer_id", "dated").agg(F.count("*").alias("n"), decimal_sum("total").alias("spend"))
    known = shopper_ids(shoppers).select(F.col("person_id").alias("customer_id"), F.lit(True).alias("known"))
    outcome = F.when(F.col("known").isNull(), "no_shopper").when(~F.col("dated"), "no_date").otherwise("counted")
    used = per_id.join(known, "customer_id", "left").groupBy("source", outcome.alias("outcome"))
    used = used.agg(F.sum("n").alias("n"), decimal_sum("spend").alias("spend")).checkpoint()

    # Sums are exact, so what was received less what is current was replaced.
    everything = received.groupBy("source").agg(F.count("*").alias("n"), decimal_sum("total").alias("spend"))
    rest = everything.union(used.select("source", -F.col("n"), -F.col("spend"))).groupBy("source")
    replaced = rest.agg(F.sum("n").alias("n"), decimal_sum("spend").alias("spend")).where("n > 0")
    lost = rejected.groupBy("source").agg(F.count("*").alias("n"))
    every = (
        used.unionByName(replaced.withColumn("outcome", F.lit("replaced")))
        .unionByName(lost.withColumn("outcome", F.lit("rejected")), allowMissingColumns=True)
    )
    return every.select("source", "outcome", F.col("n").alias("n_rows"), F.col("spend").cast("double").alias("total_spend"))
