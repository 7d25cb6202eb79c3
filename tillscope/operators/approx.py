"""Approximate distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches, which aggregate partially in every
task and merge small summaries, so their cost does not depend on how the
data is skewed:

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use the Greenwald-Khanna summary behind ``percentile_approx``,
  which always returns a value present in the data;
* heavy hitters use the frequent-items summary of Karp, Schenker and
  Papadimitriou (``DataFrame.stat.freqItems``) to find a bounded set of
  candidates, whose exact shares a second pass then counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.dates import day_first_date, weekday_name, year_month
from tillscope.operators.joins import shopper_ids

# Relative standard deviation asked of HyperLogLog++: errors beyond 5% are
# five standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000

# Customers holding at least this share of purchase rows are heavy.
HEAVY_SHARE = 0.01


def approx_distinct_customers_by_weekday(
    shoppers: DataFrame, purchases: DataFrame, parse=day_first_date, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct matched shoppers buying on each weekday.

    Purchases are first reduced to distinct (customer, weekday) pairs, which
    partial aggregation does before the shuffle, then kept when the id is a
    shopper's; the sketch counts the rest.
    """
    pairs = (
        purchases.select("customer_id", weekday_name(parse("date")).alias("days_of_week"))
        .where(F.col("days_of_week").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    ids = shopper_ids(shoppers)
    matched = pairs.join(ids, pairs["customer_id"] == ids["person_id"], "left_semi")
    return matched.groupBy("days_of_week").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_customers_est")
    )


def approx_distinct_customers_by_month(
    raw_purchases: DataFrame, parse=day_first_date, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct non-null customer ids per sale month, matched or not."""
    rows = raw_purchases.select("customer_id", year_month(parse("date")).alias("month")).where(
        F.col("month").isNotNull() & F.col("customer_id").isNotNull()
    )
    return rows.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_customers_est")
    )


def approx_total_quantiles_by_weekday(
    raw_purchases: DataFrame, parse=day_first_date, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of the total per weekday."""
    rows = raw_purchases.select(weekday_name(parse("date")).alias("days_of_week"), "total").where(
        F.col("days_of_week").isNotNull() & F.col("total").isNotNull()
    )
    agg = rows.groupBy("days_of_week").agg(
        F.percentile_approx("total", [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select("days_of_week", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_customers(raw_purchases: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Customer ids holding at least ``share`` of the non-null purchase rows.

    The frequent-items pass returns every id above 90% of ``share`` (and
    perhaps a few more); there are at most ``1 / (0.9 * share)`` of them, so
    the candidate list is bounded and broadcast.  Their rows are then
    counted exactly.
    """
    ids = raw_purchases.select("customer_id").where(F.col("customer_id").isNotNull())
    support = 0.9 * share
    candidates = ids.stat.freqItems(["customer_id"], support).select(
        F.explode("customer_id_freqItems").alias("_cand")
    )
    total = ids.agg(F.count(F.lit(1))).scalar()
    counted = (
        ids.join(F.broadcast(candidates), ids["customer_id"] == F.col("_cand"), "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    shares = counted.select("customer_id", (F.col("_n") / total).alias("share_est"))
    return shares.where(F.col("share_est") >= share)


def hot_customer_ids(raw_purchases: DataFrame, share: float = HEAVY_SHARE) -> list[str]:
    """The ids of :func:`approx_heavy_customers` as a list, for salting joins.

    At most ``1 / share`` ids can hold ``share`` of the rows each, so the
    list brought to the driver is bounded whatever the data size.
    """
    return [r["customer_id"] for r in approx_heavy_customers(raw_purchases, share).collect()]
