"""Tables brought up to date from delivered files, against a plain-Python reading of the same files."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.feed_brute_force import PURCHASE_NAMES, SHOPPER_NAMES, parse
from tillscope.operators.conform import conform_purchases, conform_shoppers
from tillscope.operators.ledger import feed_purchase_changes, purchase_ledger, shopper_master
from tillscope.schemas import PURCHASE_COLUMNS, PURCHASE_TYPES, RAW_PURCHASES_SCHEMA, SHOPPER_COLUMNS, SHOPPERS_SCHEMA
from tillscope.sources.feeds import clean_line, load_invoices, load_shoppers_csv, quarantine_invoices
from tillscope.sources.tables import read_feed_lines, read_purchases, read_resent_lines, read_shoppers


def conformed(values):
    out = []
    for column, value in zip(PURCHASE_COLUMNS, values):
        if PURCHASE_TYPES[column] == "double":
            value = float(value) if value is not None else 0.0
        elif PURCHASE_TYPES[column] == "int":
            value = int(value) if value is not None else 0
        elif column == "date" and value is not None and "#" in value:
            value = None
        out.append(value)
    return tuple(out)


def delivered(folder):
    """Every accepted row of the folder's purchase files, in the order sent."""
    for table in ("feed_lines", "resent_lines"):
        lines = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
        rows = [(name, no, rec) for name, no, reason, rec in parse(lines, "purchases_", ["Invoice ID", *PURCHASE_NAMES]) if reason is None]
        for _, _, rec in sorted(rows, key=lambda r: r[:2]):
            if (rec["Invoice ID"] or "").lstrip("+-").isdigit():
                yield int(rec["Invoice ID"]), conformed([rec[n] for n in PURCHASE_NAMES])


def stored(spark, folder):
    rows = conform_purchases(read_purchases(spark, folder), keep=("invoice_id", "received_at")).collect()
    return [(r.invoice_id, r.received_at, tuple(r)[2:]) for r in rows]


def nulls_first(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_ledger(spark, folder, purchases):
    return purchase_ledger(purchases, load_invoices(read_feed_lines(spark, folder)), load_invoices(read_resent_lines(spark, folder)))


def test_ledger_like_brute_force(spark, folder):
    expected = {}
    for invoice, received, row in sorted(stored(spark, folder), key=lambda r: nulls_first(r[2]), reverse=True):
        if invoice not in expected or received >= expected[invoice][0]:
            expected[invoice] = (received, row)
    expected = {i: row for i, (_, row) in expected.items()} | dict(delivered(folder))
    got = run_ledger(spark, folder, read_purchases(spark, folder))
    assert got.columns == ["invoice_id", *PURCHASE_COLUMNS]
    assert_same_rows(rows_of_spark(got), [(i, *row) for i, row in expected.items()])


def test_ledger_again_changes_nothing(spark, sf0001):
    once = run_ledger(spark, sf0001, read_purchases(spark, sf0001)).cache()
    twice = run_ledger(spark, sf0001, once.withColumn("received_at", F.lit(None).cast("timestamp")))
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


HEADER = "Invoice ID,CustomerID,Product line,Unit price,Quantity,Tax 5%,Total,Date,Time,Payment,cogs,gross margin percentage,gross income,Rating"


def lines(spark, *files):
    # Made-up files with one purchase of the given invoice and total in each line.
    rows = [(name, 1, HEADER) for name, _ in files]
    rows += [(name, at, f"{i},K1,Books,10,1,0.5,{total},5/1/2019,10:00,Card,9.5,4.76,0.5,") for name, own in files for at, (i, total) in enumerate(own, 2)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def purchase(invoice, total, received, payment="Card"):
    return (invoice, "K1", "Books", 10.0, 1, 0.5, total, "5/1/2019", "10:00", payment, 9.5, 4.76, 0.5, None, received)


def test_last_delivery_and_latest_arrival_count(spark):
    feed = lines(spark, ("purchases_b.csv", [(1, 20), (1, 21)]), ("purchases_a.csv", [(1, 30), (2, 31), ("x", 1), ("", 1)]))
    resent = lines(spark, ("purchases_a.csv", [(2, 40)]))
    t = dt.datetime(2020, 1, 1)
    later = t + dt.timedelta(days=1)
    known = [purchase(1, 1.0, later), purchase(3, 5.0, t), purchase(3, 4.0, later), purchase(3, 4.0, later, None), purchase(3, 6.0, later)]
    got = purchase_ledger(spark.createDataFrame(known, RAW_PURCHASES_SCHEMA), load_invoices(feed), load_invoices(resent))
    assert sorted((r.invoice_id, r.total, r.payment) for r in got.collect()) == [(1, 21.0, "Card"), (2, 40.0, "Card"), (3, 4.0, None)]
    assert sorted(tuple(r) for r in quarantine_invoices(feed).collect()) == [("purchases_a.csv", 4, "no_invoice_id"), ("purchases_a.csv", 5, "no_invoice_id")]


def test_changes_compare_by_value(spark):
    t = dt.datetime(2020, 1, 1)
    known = conform_purchases(spark.createDataFrame([purchase(1, 100.0, t), purchase(2, 100.0, t)], RAW_PURCHASES_SCHEMA), keep=("invoice_id",)).withColumn("rating", F.lit(0.0))
    feed = lines(spark, ("purchases_a.csv", [(1, "100"), (2, "100.5"), (2, "100.50"), (3, "1")]))
    got = feed_purchase_changes(load_invoices(feed), known).collect()
    assert sorted((r.invoice_id, r.total, r.status) for r in got) == [(2, 100.5, "changed"), (3, 1.0, "new")]


def test_changes_like_brute_force(spark, folder):
    known = {(i, *row) for i, _, row in stored(spark, folder)}
    ids = {row[0] for row in known}
    expected = {(i, *row) for i, row in delivered(folder)} - known
    both = read_feed_lines(spark, folder).unionByName(read_resent_lines(spark, folder))
    got = feed_purchase_changes(load_invoices(both), conform_purchases(read_purchases(spark, folder), keep=("invoice_id",)))
    assert_same_rows(rows_of_spark(got), [(*row, "changed" if row[0] in ids else "new") for row in expected])


def test_master_like_brute_force(spark, folder):
    shoppers = conform_shoppers(read_shoppers(spark, folder))
    expected = {}
    for row in sorted((tuple(r) for r in shoppers.collect()), key=lambda r: tuple((v is None, v if v is not None else 0) for v in r), reverse=True):
        expected[row[0]] = row
    files = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    accepted = [(name, no, rec) for name, no, reason, rec in parse(files, "shoppers_", SHOPPER_NAMES) if reason is None]
    for _, _, rec in sorted(accepted, key=lambda r: r[:2]):
        if rec["person_id"] is not None:
            age = int(rec["age"]) if (rec["age"] or "").lstrip("+-").isdigit() else 0
            loyal = (rec["loyal_customer"] or "").lower() == "true"
            expected[rec["person_id"]] = (rec["person_id"], rec["postcode"], rec["state"], rec["gender"], age, rec["account_type"], loyal)
    rows = load_shoppers_csv(read_feed_lines(spark, folder), keep=("file_name", "line_no"))
    got = shopper_master(shoppers, rows).cache()
    assert got.columns == SHOPPER_COLUMNS
    assert_same_rows(rows_of_spark(got), [row for i, row in expected.items() if i is not None])
    assert_same_rows(rows_of_spark(shopper_master(got, rows)), rows_of_spark(got))


def test_nulls_of_a_delivery_stand(spark):
    shoppers = spark.createDataFrame([("a", "1", "NSW", "F", 20, "debit", True), ("b", None, "NSW", "F", 20, "debit", True), ("b", "2", "NSW", "F", 20, "debit", True)], SHOPPERS_SCHEMA)
    sent = spark.createDataFrame([("f", 2, "a", None, None, None, 0, None, False), ("f", 3, None, "9", None, None, 0, None, False)], "file_name string, line_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SHOPPERS_SCHEMA))
    assert sorted(map(tuple, shopper_master(shoppers, sent).collect())) == [("a", None, None, None, 0, None, False), ("b", "2", "NSW", "F", 20, "debit", True)]


def test_one_carriage_return_goes(spark):
    rows = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "line string").select(clean_line("line"))
    assert [r[0] for r in rows.collect()] == ["a", "a\r", "a"]
