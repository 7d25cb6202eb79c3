"""The update run: both tables brought up to date from the deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import ledger, spend
from tillscope.operators.conform import conform_purchases, conform_shoppers
from tillscope.sources import feeds, tables
from tillscope.sources.shared import delivered


def refresh_customer_data(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Update both tables of ``folder``, recompute spend per weekday and account for every purchase row.

    Writes Parquet datasets under the new path ``out``: ``purchases`` and
    ``shoppers`` (the updated tables), ``rejected_lines`` with the reasons,
    ``spend_by_weekday`` over the updated tables, and ``delivered_purchases``
    (the readable lines, parsed once).  Returns the account of
    :func:`tillscope.operators.ledger.account_for_purchases`.
    """
    stored = tables.read_purchases(spark, folder)
    feed, resent = tables.read_feed_lines(spark, folder), tables.read_resent_lines(spark, folder)
    named = lambda rows, source: rows.withColumn("source", F.lit(source))

    readable = named(feeds.load_invoices(feed), "feed_lines").union(named(feeds.load_invoices(resent), "resent_lines"))
    readable = delivered(readable, f"{out}/delivered_purchases")
    unreadable = named(feeds.quarantine_invoices(feed), "feed_lines").union(named(feeds.quarantine_invoices(resent), "resent_lines"))
    rejected = delivered(unreadable.union(named(feeds.quarantine_shoppers(feed), "feed_lines")), f"{out}/rejected_lines")

    first, again = (readable.where(F.col("source") == source).drop("source") for source in ("feed_lines", "resent_lines"))
    purchases = delivered(ledger.purchase_ledger(stored, first, again), f"{out}/purchases")
    people = feeds.load_shoppers_csv(feed, keep=("file_name", "line_no"))
    known = conform_shoppers(tables.read_shoppers(spark, folder))
    shoppers = delivered(ledger.shopper_master(known, people), f"{out}/shoppers")
    delivered(spend.spend_by_weekday(shoppers, purchases), f"{out}/spend_by_weekday")

    columns = ["source", "invoice_id", "total"]
    received = named(conform_purchases(stored, keep=("invoice_id",)), "purchases").select(columns).union(readable.select(columns))
    lost = rejected.where(F.col("file_name").startswith(feeds.PURCHASE_PREFIX))
    return ledger.account_for_purchases(received, lost, purchases, shoppers)
