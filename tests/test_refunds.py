"""Refunds and their sales, against a search of every pair."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tillscope.functions.dates import day_first_date, sale_timestamp
from tillscope.functions.text import plain_text
from tillscope.operators.conform import conform_purchases
from tillscope.operators.refunds import refund_origins
from tillscope.sources.tables import read_purchases


def by_search(purchases):
    sale_at = sale_timestamp(day_first_date("date"), "time", midnight_default=True)
    rows = purchases.select("*", sale_at.alias("at"), day_first_date("date").alias("day"), plain_text("product_line").alias("line")).collect()
    sales = {}
    for r in rows:
        if r.quantity > 0 and r.at is not None:
            sales.setdefault((r.customer_id, r.line), []).append(r)
    out = []
    for r in (r for r in rows if r.quantity < 0):
        fits = []
        if None not in (r.customer_id, r.line, r.at):
            fits = [s for s in sales.get((r.customer_id, r.line), []) if s.at <= r.at and s.quantity >= -r.quantity]
        best = max(fits, key=lambda s: (s.unit_price == r.unit_price, s.at, s.invoice_id), default=None)
        found = (best.invoice_id, best.day.isoformat(), best.unit_price == r.unit_price) if best else (None, None, None)
        out.append((r.invoice_id, r.customer_id, r.total, *found))
    return out


@pytest.mark.parametrize("partitions", [1, 13])
def test_like_a_search_of_every_pair(spark, partitions):
    # One customer holds most rows, so its sales spread over several partitions.
    draw = random.Random(5)
    rows = [
        (
            i,
            draw.choice(["hot"] * 8 + ["a", "b", None]),
            draw.choice(["Books", " books", "Toys", None]) if i % 3 else "Books",
            draw.choice([0.0, 1.5, 2.0, 3.25]),
            draw.choice([-9, -5, -3, -2, -1, 0, 1, 2, 3, 4, 7, 8]),
            float(i),
            draw.choice(["5/1/2019", "6/1/2019", "7/2/2019", "2019-01-05", None]),
            draw.choice(["10:00", "11:30", None]),
        )
        for i in range(600)
    ]
    purchases = spark.createDataFrame(rows, "invoice_id long, customer_id string, product_line string, unit_price double, quantity int, total double, date string, time string")
    expected = by_search(purchases)
    assert {row[5] for row in expected} == {None, False, True}
    assert_same_rows(rows_of_spark(refund_origins(purchases, partitions=partitions)), expected)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_stored_purchases(spark, request, name):
    stored = conform_purchases(read_purchases(spark, request.getfixturevalue(name)), keep=("invoice_id",))
    purchases = stored.groupBy("invoice_id").agg(F.min(F.struct(*stored.columns[1:])).alias("row")).select("invoice_id", "row.*").cache()
    assert_same_rows(rows_of_spark(refund_origins(purchases)), by_search(purchases))


def test_without_sales_or_rows(spark):
    schema = "invoice_id long, customer_id string, product_line string, unit_price double, quantity int, total double, date string, time string"
    alone = spark.createDataFrame([(1, "a", "Books", 1.0, -1, -1.0, "5/1/2019", "10:00")], schema)
    assert [tuple(r) for r in refund_origins(alone).collect()] == [(1, "a", -1.0, None, None, None)]
    assert refund_origins(alone.limit(0)).collect() == []
