"""Tracing refunds to the sales that they take back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.dates import day_first_date, sale_timestamp
from tillscope.functions.text import plain_text
from tillscope.operators.ordering import running_greatest


def _unit_ranges(units: Column, is_sale: Column, bits: int) -> Column:
    """Ranges of unit counts, such that a sale and a refund share exactly one if the sale has enough units.

    A sale of more units than a refund returns has a 1 where the two numbers
    first differ in binary, and the refund a 0.  They share the range of numbers
    that begin like the sale's up to that digit.  Equal numbers share themselves.
    """
    ranges = [F.struct(F.lit(-1).alias("digit"), units.alias("start"))]
    for digit in range(bits):
        start = F.shiftright(units, digit)
        one = start.bitwiseAND(F.lit(1)) == 1
        ranges.append(F.when(one == is_sale, F.struct(F.lit(digit).alias("digit"), F.when(one, start).otherwise(start + 1).alias("start"))))
    return F.array_compact(F.array(*ranges))


def refund_origins(purchases: DataFrame, parse=day_first_date, partitions: int | None = None) -> DataFrame:
    """Each refund with the sale that it most likely takes back.

    ``purchases`` has one row per ``invoice_id``; a refund has a quantity below
    0.  Its origin is a sale to the same customer, of the same product line, no
    later than the refund and of at least as many units.  Sales at the refund's
    unit price go first, then later ones, then higher invoice numbers.  Refunds
    without a customer, line, date or fitting sale have null in ``origin_id``,
    ``origin_date`` and ``same_price``.

    A refund is not compared with its customer's sales one by one.  Both are
    put in ranges of units (see :func:`_unit_ranges`), and the latest sale so
    far in each range is found in one ordered pass that splits hot customers.
    """
    day = parse("date")
    rows = purchases.select(
        "invoice_id",
        "customer_id",
        plain_text("product_line").alias("line"),
        "unit_price",
        F.col("quantity").cast("bigint").alias("quantity"),
        day.alias("day"),
        sale_timestamp(day, "time", midnight_default=True).alias("sale_at"),
    )
    placed = rows.where("customer_id IS NOT NULL AND line IS NOT NULL AND sale_at IS NOT NULL AND quantity <> 0")
    refunded = placed.where("quantity < 0").select("customer_id", "line").distinct()
    # The checkpoint fixes the numbers.
    refunded = refunded.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    bits = int(purchases.agg(F.max("quantity")).first()[0] or 0).bit_length()

    is_sale = F.col("quantity") > 0
    prices = F.array(
        F.struct(F.lit(True).alias("own"), F.col("unit_price").alias("price")),
        F.struct(F.lit(False).alias("own"), F.lit(0.0).alias("price")),
    )
    spread = (
        placed.join(refunded, ["customer_id", "line"])
        .withColumn("at_price", F.explode(prices))
        .withColumn("units", F.explode(_unit_ranges(F.abs("quantity"), is_sale, bits)))
        .select(
            F.struct("id", "at_price", "units").alias("key"),
            "sale_at",
            (~is_sale).alias("is_refund"),
            "invoice_id",
            F.when(is_sale, F.struct("sale_at", "invoice_id", "unit_price", "day")).alias("sale"),
        )
    )
    found = running_greatest(spread, "key", ["sale_at", "is_refund", "invoice_id"], "sale", partitions).where("is_refund")
    at_own_price = F.max(F.when(F.col("key.at_price.own"), F.col("greatest")))
    origins = found.groupBy("invoice_id").agg(F.coalesce(at_own_price, F.max("greatest")).alias("origin"))
    refunds = purchases.where("quantity < 0").select("invoice_id", "customer_id", "total", "unit_price")
    return refunds.join(origins, "invoice_id", "left").select(
        "invoice_id",
        "customer_id",
        "total",
        F.col("origin.invoice_id").alias("origin_id"),
        F.col("origin.day").alias("origin_date"),
        (F.col("origin.unit_price") == F.col("unit_price")).alias("same_price"),
    )
