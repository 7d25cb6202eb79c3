"""Forecasts read nothing from later days, and beat simple ones on days held out."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillscope.functions.dates import day_first_date
from tillscope.operators.conform import conform_purchases
from tillscope.operators.forecasts import forecast_daily_spend, predict_repurchase
from tillscope.schemas import SHOPPERS_SCHEMA
from tillscope.sources.tables import read_purchases, read_shoppers

LATEST = dt.date(2021, 12, 31)


def without_later_rows(purchases, as_of):
    """The purchases dated up to ``as_of``, and one orphan on the latest day."""
    day = day_first_date("date")
    marker = purchases.where(day == F.lit(LATEST)).limit(1).withColumn("customer_id", F.lit("nobody"))
    return purchases.where(day <= F.lit(as_of)).union(marker)


def test_spend_beats_repeating_the_last_week(spark, sf001):
    purchases = conform_purchases(read_purchases(spark, sf001)).cache()
    rows = forecast_daily_spend(purchases).where("actual IS NOT NULL").toPandas()
    cut = LATEST - dt.timedelta(days=28)
    assert set(rows.as_of) == {cut}

    day, line = day_first_date("date").alias("day"), F.lower(F.trim("product_line")).alias("line")
    spent = {(r.line, r.day): r.spend for r in purchases.groupBy(line, day).agg(F.sum("total").alias("spend")).collect()}
    assert all(abs(r.actual - spent.get((r.product_line, r.sale_date), 0.0)) < 1e-6 for r in rows.itertuples())
    lines = {name for name, when in spent if name is not None and when is not None and when <= cut}
    assert len(rows) == 28 * len(lines)

    week_before = lambda r: spent.get((r.product_line, cut - dt.timedelta(days=6 - ((r.sale_date - cut).days - 1) % 7)), 0.0)
    repeated = sum((week_before(r) - r.actual) ** 2 for r in rows.itertuples())
    assert sum((rows.forecast - rows.actual) ** 2) <= 0.8 * repeated


def test_spend_forecast_reads_no_later_row(spark, sf0001):
    purchases = conform_purchases(read_purchases(spark, sf0001))
    cut = LATEST - dt.timedelta(days=28)
    forecasts = lambda rows: {(r.product_line, r.sale_date): r.forecast for r in forecast_daily_spend(rows).where(F.col("as_of") == F.lit(cut)).collect()}
    assert forecasts(purchases) == pytest.approx(forecasts(without_later_rows(purchases, cut)))


def test_spend_of_a_short_history(spark):
    rows = [("Books", "1/1/2020", 10.0), ("books ", "2/1/2020", 20.0), (None, "2/1/2020", 5.0), ("Toys", None, 5.0)]
    purchases = spark.createDataFrame(rows, "product_line string, date string, total double")
    got = forecast_daily_spend(purchases).collect()
    assert [(r.product_line, r.forecast, r.actual) for r in got] == [("books", 15.0, None)] * 28
    assert forecast_daily_spend(purchases.limit(0)).collect() == []


def test_returns_on_the_days_held_out(spark, sf001):
    shoppers, purchases = read_shoppers(spark, sf001), read_purchases(spark, sf001)
    scored = predict_repurchase(shoppers, purchases).cache()
    assert scored.count() == scored.select("person_id", "as_of").distinct().count()
    assert scored.where("return_probability NOT BETWEEN 0 AND 1 OR return_probability IS NULL").isEmpty()
    assert {r.as_of for r in scored.where("returned IS NULL").select("as_of").distinct().collect()} == {LATEST}

    cut = LATEST - dt.timedelta(days=90)
    days = purchases.select(F.col("customer_id").alias("person_id"), day_first_date("date").alias("day"))
    days = days.join(shoppers.select("person_id").distinct(), "person_id")
    came = {r.person_id: r.late for r in days.groupBy("person_id").agg(F.max(F.col("day") > F.lit(cut)).alias("late"), F.min("day").alias("first")).where(F.col("first") <= F.lit(cut)).collect()}
    tested = scored.where("returned IS NOT NULL")
    assert {r.person_id: r.returned for r in tested.collect()} == came

    labelled = tested.withColumn("label", F.col("returned").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(labelled) >= 0.67
    mean, share = labelled.agg(F.avg("return_probability"), F.avg("label")).first()
    assert abs(mean - share) <= 0.05


def test_returns_read_no_later_row(spark, sf0001):
    shoppers, purchases = read_shoppers(spark, sf0001), read_purchases(spark, sf0001)
    cut = LATEST - dt.timedelta(days=90)
    scores = lambda rows: {r.person_id: r.return_probability for r in predict_repurchase(shoppers, rows).where(F.col("as_of") == F.lit(cut)).collect()}
    assert scores(purchases) == pytest.approx(scores(without_later_rows(purchases, cut)), abs=1e-6)


def test_returns_without_a_past(spark):
    shoppers = spark.createDataFrame([("a", "1", "NSW", "F", 20, "debit", True)], SHOPPERS_SCHEMA)
    purchases = spark.createDataFrame([("a", "1/1/2020"), ("b", "1/1/2020"), (None, None)], "customer_id string, date string")
    assert [tuple(r) for r in predict_repurchase(shoppers, purchases).collect()] == [("a", dt.date(2020, 1, 1), 0.5, None)]
    assert predict_repurchase(shoppers, purchases.limit(0)).collect() == []
