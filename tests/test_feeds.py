"""The CSV feed parser agrees with a plain-Python reading of the same lines."""

import os

import pandas as pd
import pytest

from tests.feed_brute_force import PURCHASE_NAMES, SHOPPER_NAMES, parse
from tillscope.sources.feeds import (
    csv_scan_inferred,
    load_purchases_csv,
    load_shoppers_csv,
    quarantine_feed_lines,
)
from tillscope.sources.tables import read_feed_lines


def _feed(folder):
    return pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))


def _num(v, kind):
    if v is None:
        return 0 if kind == "int" else 0.0
    try:
        return int(v) if kind == "int" else float(v)
    except ValueError:
        return 0 if kind == "int" else 0.0


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_quarantine_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    feed = _feed(folder)
    expected = sorted(
        (f, int(n), r)
        for prefix, req in (("shoppers_", SHOPPER_NAMES), ("purchases_", PURCHASE_NAMES))
        for f, n, r, _ in parse(feed, prefix, req)
        if r is not None
    )
    got = sorted(tuple(r) for r in quarantine_feed_lines(read_feed_lines(spark, folder)).collect())
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_load_shoppers_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    expected = []
    for _, _, reason, rec in parse(_feed(folder), "shoppers_", SHOPPER_NAMES):
        if reason is None:
            age = rec["age"]
            age = int(age) if age is not None and age.lstrip("+-").isdigit() else 0
            loyal = (rec["loyal_customer"] or "").lower() == "true"
            expected.append(
                (rec["person_id"], rec["postcode"], rec["state"], rec["gender"], age, rec["account_type"], loyal)
            )
    got = [tuple(r) for r in load_shoppers_csv(read_feed_lines(spark, folder)).collect()]
    key = lambda r: tuple("" if x is None else str(x) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_load_purchases_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    kinds = ["s", "s", "d", "int", "d", "d", "date", "s", "s", "d", "d", "d", "d"]
    expected = []
    for _, _, reason, rec in parse(_feed(folder), "purchases_", PURCHASE_NAMES):
        if reason is None:
            row = []
            for name, kind in zip(PURCHASE_NAMES, kinds):
                v = rec[name]
                if kind == "int":
                    row.append(_num(v, "int"))
                elif kind == "d":
                    row.append(round(_num(v, "d"), 9))
                elif kind == "date":
                    row.append(None if v is None or "#" in v else v)
                else:
                    row.append(v)
            expected.append(tuple(row))
    got = [
        tuple(round(x, 9) if isinstance(x, float) else x for x in r)
        for r in load_purchases_csv(read_feed_lines(spark, folder)).collect()
    ]
    key = lambda r: tuple("" if x is None else str(x) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_rejected_and_accepted_lines_cover_all_data_lines(spark, sf001):
    feed = read_feed_lines(spark, sf001)
    data_lines = feed.where("line_no > 1 AND (file_name LIKE 'shoppers_%' OR file_name LIKE 'purchases_%')").count()
    accepted = load_shoppers_csv(feed).count() + load_purchases_csv(feed).count()
    assert accepted + quarantine_feed_lines(feed).count() == data_lines


def test_quoted_fields_and_headers_bind_by_name(spark):
    # Two small made-up files: reordered columns, a quoted comma and a BOM.
    rows = [
        ("purchases_a.csv", 1, "﻿Total,Date,CustomerID,Product line,Unit price,Quantity,Tax 5%,Time,"
         "Payment,cogs,gross margin percentage,gross income,Rating,note\r"),
        ("purchases_a.csv", 2, '100,5/1/2019,K1,"Food, fresh",10,10,5,10:00,Card,95,4.76,5,7,"a ""b"""\r'),
        ("purchases_a.csv", 3, "\r"),
        ("purchases_a.csv", 4, "1,2,3\r"),
        ("purchases_b.csv", 1, "CustomerID,Total"),
        ("purchases_b.csv", 2, "K2,5"),
    ]
    feed = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = load_purchases_csv(feed).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.customer_id, r.product_line, r.total, r.date, r.quantity) == ("K1", "Food, fresh", 100.0, "5/1/2019", 10)
    reasons = sorted(tuple(x) for x in quarantine_feed_lines(feed).collect())
    assert reasons == [
        ("purchases_a.csv", 3, "blank"),
        ("purchases_a.csv", 4, "field_count"),
        ("purchases_b.csv", 2, "missing_column"),
    ]
    inferred = csv_scan_inferred(feed, "purchases_")
    types = dict(inferred.dtypes)
    assert types["Total"] == "int" and types["Unit price"] == "int" and types["CustomerID"] == "string"
