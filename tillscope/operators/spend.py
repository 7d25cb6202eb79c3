"""Spend reports over shoppers and purchases.

Reports that sum matched purchases never push raw purchase rows through the
shopper join.  Purchases are first aggregated per customer id (and report
key, such as the weekday); partial aggregation does that before any
shuffle, so the hot customer id shrinks to a handful of rows.  The small
per-id partials are then joined to the shopper rows, which applies the
matching rule - a purchase counts once per shopper row with its id - and the
partials are summed again.  The answer equals aggregating the full join, at
a fraction of the shuffle.

All money is summed exactly (see :mod:`tillscope.functions.amounts`).
Purchases are expected to be conformed (missing totals are 0.0).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.amounts import decimal_sum, exact_sum
from tillscope.functions.dates import (
    day_first_date,
    hour_of_day,
    weekday_name,
    year_month,
)
from tillscope.operators.customers import coded_age_band
from tillscope.operators.joins import join_shoppers_purchases
from tillscope.schemas import PURCHASE_COLUMNS, SHOPPER_COLUMNS

# The weekday names produced by :func:`weekday_name`, Monday first.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Amounts at or above the cap threshold on the capped weekday count as the cap.
CAP_DAY = "Wed"
CAP_THRESHOLD = 100
CAP_VALUE = 99

# Purchases above this total flag the shopper as loyal; exactly it is dropped.
LOYALTY_THRESHOLD = 1000


def date_purchases(purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Conformed purchases with ``date`` parsed and ``days_of_week`` added.

    Every row is kept; text that is not a day-first date gives a null date
    and a null weekday.
    """
    rest = [c for c in PURCHASE_COLUMNS if c != "date"]
    parsed = parse("date")
    return purchases.select(
        *rest, parsed.alias("date"), weekday_name(parsed).alias("days_of_week")
    )


def _with_weekday(purchases: DataFrame, parse, amount_of=None) -> DataFrame:
    """customer_id, days_of_week and amount of purchases.

    Rows without a weekday are kept here and their group dropped after
    aggregating (see :func:`_partials`): a filter on the weekday would be
    pushed below this projection and parse every date a second time.
    ``amount_of`` turns the weekday column into the amount; by default the
    amount is ``total``.
    """
    dated = purchases.select("customer_id", "total", weekday_name(parse("date")).alias("days_of_week"))
    amount = F.col("total") if amount_of is None else amount_of(F.col("days_of_week"))
    return dated.select("customer_id", "days_of_week", amount.alias("_amount"))


def _partials(rows: DataFrame, keys) -> DataFrame:
    """Per customer id and ``keys``: row count and exact amount sum; null keys dropped."""
    parts = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *keys)
        .agg(F.count(F.lit(1)).alias("_n"), decimal_sum("_amount").alias("_sum"))
    )
    for k in keys:
        parts = parts.where(F.col(k).isNotNull())
    return parts


def _match(partials: DataFrame, shoppers: DataFrame, shopper_cols=()) -> DataFrame:
    """Join per-id partials to shopper rows: one copy per matching shopper row."""
    s = shoppers.select(F.col("person_id").alias("_pid"), *shopper_cols)
    return partials.join(s, partials["customer_id"] == s["_pid"], "inner")


def _weekday_spend(shoppers: DataFrame, purchases: DataFrame, parse, amount_of=None) -> DataFrame:
    parts = _partials(_with_weekday(purchases, parse, amount_of), ["days_of_week"])
    matched = _match(parts, shoppers)
    return matched.groupBy("days_of_week").agg(exact_sum("_sum").alias("total_spend"))


def spend_by_weekday(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Uncapped spend of matched, dated purchases per weekday (at most 7 rows).

    A purchase counts once per shopper row with its id; orphan and undated
    purchases do not count.
    """
    return _weekday_spend(shoppers, purchases, parse)


def spend_by_weekday_month_first(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """:func:`spend_by_weekday` with sale dates read month first (``1/27/2019``)."""
    from tillscope.functions.dates import month_first_date

    return _weekday_spend(shoppers, purchases, month_first_date)


def capped_amount(day=CAP_DAY, threshold=CAP_THRESHOLD, cap=CAP_VALUE, parse=day_first_date, weekday=None):
    """A purchase's amount with the weekday cap applied.

    On ``day``, totals of ``threshold`` or more count as ``cap``; all other
    totals count as they are (so 99.50 stays 99.50).  ``weekday`` is the
    sale weekday when already computed; otherwise it is parsed from ``date``.
    """
    wd = weekday_name(parse("date")) if weekday is None else weekday
    hit = (wd == day) & (F.col("total") >= threshold)
    return F.when(hit, F.lit(float(cap))).otherwise(F.col("total"))


def capped_spend_by_weekday(
    shoppers: DataFrame,
    purchases: DataFrame,
    day=CAP_DAY,
    threshold=CAP_THRESHOLD,
    cap=CAP_VALUE,
    parse=day_first_date,
) -> DataFrame:
    """Spend per weekday with the cap applied before summing."""
    return _weekday_spend(
        shoppers, purchases, parse, lambda wd: capped_amount(day, threshold, cap, parse, weekday=wd)
    )


def weekday_spend_share(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Spend per weekday and its share of the week's matched spend.

    The share is taken over the (at most seven) weekday rows, so the window
    without a partition key sees seven rows, never raw data.
    """
    per_day = spend_by_weekday(shoppers, purchases, parse)
    week = F.sum("total_spend").over(Window.partitionBy(F.lit(1)))
    return per_day.select(
        "days_of_week",
        "total_spend",
        F.when(week != 0, F.col("total_spend") / week).alias("spend_share"),
    )


def spend_by_weekday_and_state(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Matched, dated spend per weekday and shopper state (null is a state)."""
    parts = _partials(_with_weekday(purchases, parse), ["days_of_week"])
    matched = _match(parts, shoppers, ["state"])
    return matched.groupBy("days_of_week", "state").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), exact_sum("_sum").alias("total_spend")
    )


def spend_by_weekday_and_age_band(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Matched, dated spend per weekday and coded age band; other ages dropped."""
    parts = _partials(_with_weekday(purchases, parse), ["days_of_week"])
    banded = shoppers.select("person_id", coded_age_band("age").alias("age_range")).where(
        F.col("age_range").isNotNull()
    )
    matched = _match(parts, banded, ["age_range"])
    return matched.groupBy("days_of_week", "age_range").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), exact_sum("_sum").alias("total_spend")
    )


def _all_matched_partials(purchases: DataFrame) -> DataFrame:
    rows = purchases.select("customer_id", F.col("total").alias("_amount"))
    return _partials(rows, [])


def spend_by_account_type(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Matched purchase count and spend per account type, dated or not."""
    matched = _match(_all_matched_partials(purchases), shoppers, ["account_type"])
    return matched.groupBy("account_type").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), exact_sum("_sum").alias("total_spend")
    )


def spend_rollup_state_gender(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Matched spend per state and gender, per state, and overall.

    ``level`` tells the grouping apart, so a real null state or gender is
    never confused with a subtotal row.
    """
    matched = _match(_all_matched_partials(purchases), shoppers, ["state", "gender"])
    rolled = matched.rollup("state", "gender").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        exact_sum("_sum").alias("total_spend"),
    )
    level = (
        F.when(F.col("_gid") == 0, "state_gender").when(F.col("_gid") == 1, "state").otherwise("all")
    )
    return rolled.select(level.alias("level"), "state", "gender", "n_rows", "total_spend")


def cap_weekday_total(
    shoppers: DataFrame,
    purchases: DataFrame,
    day=CAP_DAY,
    threshold=CAP_THRESHOLD,
    cap=CAP_VALUE,
    parse=day_first_date,
) -> DataFrame:
    """The customer job's weekday cap, as rows.

    Matched purchases on ``day`` with total of ``threshold`` or more; the
    original total moves to ``cap_total`` and ``total`` becomes the integer
    ``cap``.  ``date`` is the parsed sale date.  The filter runs on the
    purchase side before the join.
    """
    dated = purchases.withColumn("date", parse("date")).withColumn("days_of_week", weekday_name("date"))
    hits = dated.where((F.col("days_of_week") == day) & (F.col("total") >= threshold))
    s = shoppers
    joined = s.join(hits, s["person_id"] == hits["customer_id"], "inner")
    cols = []
    for c in SHOPPER_COLUMNS + PURCHASE_COLUMNS:
        if c == "total":
            cols.append(F.lit(cap).cast("int").alias("total"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, "days_of_week", F.col("total").alias("cap_total"))


def flag_loyalty(shoppers: DataFrame, purchases: DataFrame, threshold=LOYALTY_THRESHOLD) -> DataFrame:
    """The per-purchase loyalty flag over the shopper-purchase join.

    Pairs with total exactly ``threshold`` are dropped; every other pair
    keeps its twenty columns with ``loyal_customer`` set to
    ``total > threshold``.  One shopper can get both values.
    """
    kept = purchases.where(F.col("total") != threshold)
    joined = join_shoppers_purchases(shoppers, kept)
    return joined.withColumn("loyal_customer", F.col("total") > threshold)


def _store_rows(purchases: DataFrame, key_expr, key_name: str) -> DataFrame:
    # The null key is dropped after aggregating, so the key is computed once per row.
    rows = purchases.select(key_expr.alias(key_name), "total")
    agg = rows.groupBy(key_name).agg(F.count(F.lit(1)).alias("n_rows"), exact_sum("total").alias("total_spend"))
    return agg.where(F.col(key_name).isNotNull())


def monthly_spend(purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """All dated purchases, matched or not: count and spend per ``yyyy-MM``."""
    return _store_rows(purchases, year_month(parse("date")), "month")


def daily_spend(purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """All dated purchases, matched or not: count and spend per sale date."""
    return _store_rows(purchases, parse("date"), "sale_date")


def spend_by_hour(purchases: DataFrame) -> DataFrame:
    """All purchases with a readable time: count and spend per hour (0-23)."""
    return _store_rows(purchases, hour_of_day("time"), "hour")


def payment_mix_by_weekday(purchases: DataFrame, parse=day_first_date) -> DataFrame:
    """Each weekday's spend split by payment method, with each method's share.

    The share window runs over the aggregated (weekday, payment) rows only.
    """
    rows = purchases.select(weekday_name(parse("date")).alias("days_of_week"), "payment", "total")
    agg = (
        rows.groupBy("days_of_week", "payment")
        .agg(F.count(F.lit(1)).alias("n_rows"), exact_sum("total").alias("total_spend"))
        .where(F.col("days_of_week").isNotNull())
    )
    day_total = F.sum("total_spend").over(Window.partitionBy("days_of_week"))
    return agg.withColumn("spend_share", F.when(day_total != 0, F.col("total_spend") / day_total))


def product_line_spend(purchases: DataFrame) -> DataFrame:
    """All purchases: rows, units and spend per product line as written."""
    return purchases.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        exact_sum("total").alias("total_spend"),
    )


def rating_by_product_line(raw_purchases: DataFrame) -> DataFrame:
    """Mean rating per product line over rows that have a rating."""
    agg = raw_purchases.groupBy("product_line").agg(
        F.count("rating").alias("n_rated"), decimal_sum("rating").alias("_sum")
    )
    return agg.select(
        "product_line",
        "n_rated",
        F.when(F.col("n_rated") > 0, F.col("_sum").cast("double") / F.col("n_rated")).alias("avg_rating"),
    )
