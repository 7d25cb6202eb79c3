"""Looking ahead: daily spend per product line, and who will buy again.

Every forecast is made twice: as of an earlier day, to compare it with what came
after, and as of the latest sale date, to use it.  A forecast reads nothing that
is dated after the day it is made.
"""

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.amounts import exact_sum
from tillscope.functions.dates import day_first_date
from tillscope.functions.text import plain_text
from tillscope.operators.joins import shopper_ids
from tillscope.operators.models import loyalty_model

HORIZON_DAYS = 28
LEVEL_WEEKS = 26
PROFILE_WEEKS = 52

RETURN_DAYS = 90
TRAINING_PERIODS = 3


# Spend --------------------------------------------------------------------------------


def _expected_spend(daily: DataFrame, as_of: dt.date, first: dt.date, horizon: int) -> DataFrame:
    """``line``, ``day`` and ``forecast`` for the ``horizon`` days after ``as_of``."""
    past = daily.where(F.col("day") <= F.lit(as_of))
    known = max((as_of - first).days + 1, 0)
    since = lambda days: F.col("day") > F.date_sub(F.lit(as_of), days)

    # Whole weeks hold each weekday equally often.
    level_days = min(LEVEL_WEEKS, known // 7) * 7 or max(known, 1)
    recent = F.sum(F.when(since(level_days), F.col("spend")).otherwise(0.0))
    levels = past.groupBy("line").agg((recent / level_days).alias("level"))

    weekly = past.where(since(min(PROFILE_WEEKS, known // 7) * 7))
    shares = weekly.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("spend").alias("spend"))
    total = F.lit(weekly.agg(F.sum("spend")).first()[0] or 0.0)
    shares = shares.select("weekday", F.when(total > 0, 7 * F.col("spend") / total).alias("share"))

    ahead = F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), horizon))
    days = levels.withColumn("day", F.explode(ahead)).withColumn("weekday", F.weekday("day"))
    # No more than seven rows.
    forecast = F.col("level") * F.coalesce("share", F.lit(1.0))
    return days.join(F.broadcast(shares), "weekday", "left").select("line", "day", forecast.alias("forecast"))


def forecast_daily_spend(purchases: DataFrame, parse=day_first_date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each product line's expected spend for the ``horizon`` days after each ``as_of``.

    A line's forecast is its mean daily spend over the latest half year, times
    the weekday's weight over all lines in the latest year.  ``actual`` is the
    day's spend, 0.0 without purchases, and null for the days still to come.
    Case and outer spaces of product lines do not matter; purchases without a
    line or sale date are left out, and refunds count.
    """
    dated = purchases.select(plain_text("product_line").alias("line"), parse("date").alias("day"), "total")
    dated = dated.where("line IS NOT NULL AND day IS NOT NULL")
    daily = dated.groupBy("line", "day").agg(F.coalesce(exact_sum("total"), F.lit(0.0)).alias("spend")).checkpoint()
    first, latest = daily.agg(F.min("day"), F.max("day")).first()
    first, latest = first or dt.date(1970, 1, 1), latest or dt.date(1970, 1, 1)

    earlier = latest - dt.timedelta(days=horizon)
    tested = _expected_spend(daily, earlier, first, horizon).join(daily, ["line", "day"], "left")
    tested = tested.select(F.lit(earlier).alias("as_of"), "line", "day", "forecast", F.coalesce("spend", F.lit(0.0)).alias("actual"))
    ahead = _expected_spend(daily, latest, first, horizon)
    ahead = ahead.select(F.lit(latest).alias("as_of"), "line", "day", "forecast", F.lit(None).cast("double").alias("actual"))
    both = tested.union(ahead)
    return both.select("as_of", F.col("line").alias("product_line"), F.col("day").alias("sale_date"), "forecast", "actual")


# Shoppers -----------------------------------------------------------------------------

_HABITS = ["log_purchases", "log_recent", "log_year", "log_since_last", "log_since_first", "log_pace"]


def buying_habits(shoppers: DataFrame, bought: DataFrame, as_of: list[dt.date], days: int) -> DataFrame:
    """What each shopper had bought by each ``as_of``, and whether it ``returned`` within ``days`` after.

    ``bought`` has ``customer_id`` and ``day``.  Purchases are counted within
    tasks before they are shuffled.
    """
    age = F.datediff("as_of", "day")
    past = F.when(age >= 0, age)
    seen = bought.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in as_of]))).where(age >= -days)
    counts = seen.groupBy("customer_id", "as_of").agg(
        F.count(past).alias("n"),
        F.count_if(past < days).alias("recent"),
        F.count_if(past < 365).alias("year"),
        F.min(past).alias("since_last"),
        F.max(past).alias("since_first"),
        F.bool_or(age < 0).alias("returned"),
    )
    known = shopper_ids(shoppers).select(F.col("person_id").alias("customer_id"))
    pace = F.col("n") * days / (F.col("since_first") + days)
    return counts.where("n > 0").join(known, "customer_id", "left_semi").select(
        F.col("customer_id").alias("person_id"),
        "as_of",
        "returned",
        F.log1p("n").alias("log_purchases"),
        F.log1p("recent").alias("log_recent"),
        F.log1p("year").alias("log_year"),
        F.log1p("since_last").alias("log_since_last"),
        F.log1p("since_first").alias("log_since_first"),
        F.log1p(pace).alias("log_pace"),
    )


def predict_repurchase(shoppers: DataFrame, purchases: DataFrame, parse=day_first_date, days: int = RETURN_DAYS) -> DataFrame:
    """Probability that each shopper who has bought buys again within ``days`` of each ``as_of``.

    The classifier for an ``as_of`` learns from the periods of ``days`` before it:
    what shoppers had bought by the start of a period, and who came back in it.
    ``returned`` is null where the period still lies ahead.  Refunds count as
    purchases; those without a sale date do not.  Without any earlier period to
    learn from, the probability is 0.5.
    """
    dated = purchases.select("customer_id", parse("date").alias("day")).where("day IS NOT NULL")
    latest = dated.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    starts = [latest - dt.timedelta(days=days * back) for back in range(TRAINING_PERIODS + 2)]
    habits = buying_habits(shoppers, dated.where("customer_id IS NOT NULL"), starts, days)
    rows = VectorAssembler(inputCols=_HABITS, outputCol="features").transform(habits)
    rows = rows.select("person_id", "as_of", "returned", F.col("returned").cast("double").alias("label"), "features").checkpoint()

    parts = []
    for at in (0, 1):
        here = rows.where(F.col("as_of") == F.lit(starts[at]))
        lessons = rows.where(F.col("as_of").isin(starts[at + 1 : at + 1 + TRAINING_PERIODS]))
        if lessons.isEmpty():
            scored = here.withColumn("return_probability", F.lit(0.5))
        else:
            scored = loyalty_model(lessons).transform(here)
            scored = scored.withColumn("return_probability", vector_to_array("probability")[1])
        came_back = F.col("returned") if at else F.lit(None).cast("boolean")
        parts.append(scored.select("person_id", "as_of", "return_probability", came_back.alias("returned")))
    return reduce(DataFrame.union, parts)
