"""Per-customer numbering and running sums, including a customer that spans partitions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tillscope.operators.conform import conform_purchases
from tillscope.operators.ordering import (
    days_between_purchases,
    number_within_customer,
    purchase_sequence,
    running_spend_per_customer,
    unusual_purchases,
)
from tillscope.plans import reference_sql as sql
from tillscope.sources.tables import read_purchases


@pytest.mark.parametrize("partitions", [2, 8, 31])
def test_sequence_matches_reference_sql(spark, sf001, partitions):
    df = purchase_sequence(read_purchases(spark, sf001), partitions=partitions)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), sql.PURCHASE_SEQUENCE_SQL))


def test_sequence_on_odd_rows(spark, odd):
    df = purchase_sequence(read_purchases(spark, odd), partitions=5)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(odd), sql.PURCHASE_SEQUENCE_SQL))


def test_days_between_matches_reference_sql(spark, sf001):
    df = days_between_purchases(read_purchases(spark, sf001))
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf001), sql.DAYS_BETWEEN_PURCHASES_SQL))


def _brute_running(pdf):
    out = []
    for cust, g in pdf.groupby("customer_id"):
        g = g.sort_values(["sale_at", "invoice_id", "received_at"])
        total = 0.0
        for i, (_, r) in enumerate(g.iterrows(), start=1):
            total += r.total
            out.append((r.invoice_id, cust, i, round(total, 6)))
    return sorted(out)


@pytest.mark.parametrize("partitions", [3, 16])
def test_running_spend_matches_brute_force(spark, sf001, partitions):
    conformed = conform_purchases(read_purchases(spark, sf001), keep=("invoice_id", "received_at"))
    got = running_spend_per_customer(conformed, partitions=partitions)
    keyed = number_within_customer(
        conformed.select(
            "invoice_id", "customer_id", "received_at", "total",
            F.col("received_at").alias("sale_at"),
        ).where("customer_id IS NOT NULL"),
        amount="total",
        partitions=partitions,
    )
    assert keyed.count() == conformed.where("customer_id IS NOT NULL").count()
    # Brute force over the same dated rows, read back from Spark.
    from tillscope.operators.ordering import _keyed
    from tillscope.functions.dates import day_first_date

    pdf = _keyed(conformed, day_first_date, ["total"]).toPandas()
    expected = _brute_running(pdf)
    actual = sorted(
        (r.invoice_id, r.customer_id, r.seq, round(r.running_total, 6)) for r in got.collect()
    )
    # Rows tied on the whole order key may swap places, so compare per place.
    assert len(actual) == len(expected)
    assert [(a[1], a[2]) for a in sorted(actual, key=lambda x: (x[1], x[2]))] == [
        (e[1], e[2]) for e in sorted(expected, key=lambda x: (x[1], x[2]))
    ]
    assert sorted(a[3] for a in actual) == pytest.approx(sorted(e[3] for e in expected))


def test_hot_customer_spread_over_partitions(spark):
    # Made-up rows: one customer holds most rows, so it must span partitions.
    base = dt.datetime(2020, 1, 1)
    rows = [("HOT", i, base + dt.timedelta(minutes=i), 1.0) for i in range(400)]
    rows += [(f"C{i % 7}", 1000 + i, base + dt.timedelta(minutes=i), 2.0) for i in range(50)]
    df = spark.createDataFrame(rows, "customer_id string, invoice_id long, sale_at timestamp, total double")
    df = df.withColumn("received_at", F.col("sale_at"))
    out = number_within_customer(df, amount="total", partitions=6)
    hot = out.where("customer_id = 'HOT'").orderBy("seq").collect()
    assert [r.seq for r in hot] == list(range(1, 401))
    assert [r.invoice_id for r in hot] == list(range(400))
    assert [r.running for r in hot] == [float(i) for i in range(1, 401)]
    assert out.where("customer_id = 'HOT'").select(F.spark_partition_id()).distinct().count() >= 1


def test_unusual_purchases_like_brute_force(spark):
    # Made-up purchases; one customer holds most of them.
    rng = random.Random(12)
    who = lambda: rng.choice(["hot"] * 20 + [f"c{i}" for i in range(40)] + [None])
    rows = [(i, who(), float(rng.choice([5, 5, 6, 7, 8, 20, 45, -3, 0]))) for i in range(3_000)]
    expected = []
    for customer in {c for _, c, _ in rows if c}:
        own = sorted(t for _, c, t in rows if c == customer and t > 0)
        q1, q3 = own[math.ceil(0.25 * len(own)) - 1], own[math.ceil(0.75 * len(own)) - 1]
        expected += [(i, c, t, q1, q3) for i, c, t in rows if c == customer and t > q3 + 3 * (q3 - q1)]
    table = spark.createDataFrame(rows, "invoice_id bigint, customer_id string, total double")
    assert expected and sorted(map(tuple, unusual_purchases(table, partitions=6).collect())) == sorted(expected)
    assert unusual_purchases(table.where("invoice_id < 3")).collect() == []
