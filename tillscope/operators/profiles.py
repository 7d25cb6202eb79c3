"""Per-customer profiles: spend, loyalty, recency and purchase counts.

A shopper's purchases are the purchase rows whose customer id equals its
person_id exactly, each counted once however often the person_id is
repeated in the shopper table.  So purchases are aggregated per customer id
first (partial aggregation keeps the hot id cheap), and the per-id result is
then restricted to ids present among the shoppers with a semi join against
their distinct ids.  Neither step moves raw purchase rows more than once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.amounts import exact_sum
from tillscope.functions.dates import day_first_date, weekday_name, year_month
from tillscope.operators.customers import complete_age_band
from tillscope.operators.joins import shopper_ids
from tillscope.operators.spend import LOYALTY_THRESHOLD, WEEKDAYS
from tillscope.schemas import SHOPPER_COLUMNS


def _known(per_id: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Keep per-customer rows whose id is a shopper's, renamed to person_id."""
    ids = shopper_ids(shoppers)
    kept = per_id.join(ids, per_id["customer_id"] == ids["person_id"], "left_semi")
    return kept.withColumnRenamed("customer_id", "person_id")


def customer_totals(purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Per non-null customer id: purchases, exact spend, first and last sale date."""
    dated = purchases.select("customer_id", "total", parse("date").alias("_d"))
    return (
        dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            exact_sum("total").alias("total_spend"),
            F.min("_d").alias("first_date"),
            F.max("_d").alias("last_date"),
        )
    )


def spend_per_customer(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Every shopper id that bought: purchases, spend, first and last sale date."""
    return _known(customer_totals(purchases, parse), shoppers)


def loyalty_by_customer(shoppers: DataFrame, purchases: DataFrame, threshold=LOYALTY_THRESHOLD) -> DataFrame:
    """Per shopper id that bought: purchases above, below and exactly at the threshold."""
    t = F.col("total")
    per_id = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.when(t > threshold, 1)).alias("n_above"),
            F.count(F.when(t < threshold, 1)).alias("n_below"),
            F.count(F.when(t == threshold, 1)).alias("n_exact"),
        )
    )
    return _known(per_id, shoppers).withColumn("loyal_any", F.col("n_above") > 0)


def customer_rfm(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Recency, frequency and monetary value of each shopper id with dated purchases.

    Recency counts days from the shopper's last sale date to the latest sale
    date of any dated purchase in the table, matched or not.
    """
    dated = purchases.select("customer_id", "total", parse("date").alias("_d")).where(
        F.col("_d").isNotNull()
    )
    per_id = (
        dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("_d").alias("last_date"),
            F.count(F.lit(1)).alias("frequency"),
            exact_sum("total").alias("monetary"),
        )
    )
    # The latest date is one value: a scalar subquery computes it once and
    # hands it to every task, with no join.
    latest = dated.agg(F.max("_d")).scalar()
    known = _known(per_id, shoppers)
    return known.select(
        "person_id",
        "last_date",
        F.datediff(latest, F.col("last_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def enrich_shoppers(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every shopper row with its complete age band and purchase totals.

    Shoppers who never bought get 0 purchases, 0.0 spend and active false.
    """
    per_id = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("total").alias("_spend"))
    )
    joined = shoppers.join(per_id, shoppers["person_id"] == per_id["customer_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        *[shoppers[c] for c in SHOPPER_COLUMNS],
        complete_age_band(shoppers["age"]).alias("age_range"),
        n.alias("n_purchases"),
        F.coalesce(F.col("_spend"), F.lit(0.0)).alias("total_spend"),
        (n > 0).alias("active"),
    )


def purchase_count_histogram(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """How many distinct shopper ids made exactly n purchases, zero included."""
    per_id = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ids = shopper_ids(shoppers)
    counted = ids.join(per_id, ids["person_id"] == per_id["customer_id"], "left").select(
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_purchases")
    )
    return counted.groupBy("n_purchases").agg(F.count(F.lit(1)).alias("n_customers"))


def top_customers_by_spend(shoppers: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shopper ids with the highest spend, ties by person_id.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps its best k),
    so no global sort happens; the rank window then sees only k rows.
    """
    per_id = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(exact_sum("total").alias("total_spend"))
    )
    known = _known(per_id, shoppers)
    top = known.orderBy(F.col("total_spend").desc(), F.col("person_id").asc()).limit(k)
    rank = F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.col("total_spend").desc(), F.col("person_id").asc())
    )
    return top.select(rank.cast("int").alias("rank"), "person_id", "total_spend")


def weekday_spend_pivot(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """One row per shopper id with dated purchases; spend per weekday as columns.

    One aggregation per customer id with a conditional sum per weekday; a
    weekday without purchases is 0.0.
    """
    dated = purchases.select("customer_id", "total", weekday_name(parse("date")).alias("_dow")).where(
        F.col("_dow").isNotNull() & F.col("customer_id").isNotNull()
    )
    sums = [
        F.coalesce(exact_sum(F.when(F.col("_dow") == day, F.col("total"))), F.lit(0.0)).alias(day.lower())
        for day in WEEKDAYS
    ]
    per_id = dated.groupBy("customer_id").agg(*sums)
    return _known(per_id, shoppers)


def cohort_retention(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """How many shoppers of each first-purchase month buy again in each later month.

    Only dated purchases of known shoppers count.  ``months_since`` is the
    number of calendar months since the first; ``retention`` is the share of
    the cohort that buys then.  Purchases are reduced to distinct customers and
    months first, so a customer has no more rows than the calendar has months.
    """
    months = purchases.select("customer_id", F.trunc(parse("date"), "month").alias("month")).dropna().distinct()
    ids = shoppers.select(F.col("person_id").alias("customer_id"))
    own = Window.partitionBy("customer_id")
    bought = months.join(ids, "customer_id", "left_semi").withColumn("first", F.min("month").over(own))
    since = 12 * (F.year("month") - F.year("first")) + F.month("month") - F.month("first")
    counts = bought.groupBy(year_month("first").alias("cohort_month"), since.cast("int").alias("months_since")).agg(
        F.count("*").alias("n_customers")
    )
    # Everyone buys in the month of the first purchase.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", everyone)
    return sized.withColumn("retention", F.col("n_customers") / F.col("cohort_size"))
