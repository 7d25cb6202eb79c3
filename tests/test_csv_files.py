"""Reading CSV files from storage, by shared layout and by each file's own header.

The rows written below are made up for the tests.
"""

import os
import tempfile

from tests.compare import assert_same_rows, rows_of_spark
from tillscope.schemas import FEED_LINES_SCHEMA
from tillscope.sources.csv_files import (
    csv_scan,
    load_purchases_files,
    load_shoppers_files,
    read_csv_text,
    read_feed_files,
)
from tillscope.sources.feeds import load_purchases_csv

BOM = "﻿"
HEADER = "Invoice ID,CustomerID,Product line,Unit price,Quantity,Tax 5%,Total,Date,Time,Payment,cogs,gross margin percentage,gross income,Rating"
SHOPPER_FILE = [
    BOM + "person_id,postcode,state,gender,age,account_type,loyal_customer",
    "P00-0000001,0800,NT,M,31,credit,TRUE",
    "P00-0000002,2000 ,nsw,f,,Debit,",
]
PURCHASE_FILES = {
    "purchases_1.csv": [
        BOM + HEADER + "\r",
        '1,P00-0000001,"Home, ""garden""",10,1,0.5,10.5,2/3/2020,10:00,Cash,10,4.76,0.5,7\r',
        "2,P00-0000002,Pantry staples,5,2,0.5,,########,11:00,Card,10,4.76,0.5,\r",
    ],
    "purchases_2.csv": [HEADER, "3,,Electronics,95.24,1,4.76,100,1/3/2020,09:00:30,Card,95.24,4.76,4.76,9.5"],
}


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_scan_guesses_types(spark):
    folder = tempfile.mkdtemp(prefix="tillscope-csv-")
    _write(folder, "shoppers.csv", SHOPPER_FILE)
    df = csv_scan(spark, folder)
    types = dict(df.dtypes)
    assert df.columns[0] == "person_id"
    assert types["age"] == "int" and types["loyal_customer"] == "boolean"
    # Guessing loses the postcode's leading zero.
    assert types["postcode"] in ("int", "double")
    assert read_csv_text(spark, folder).where("person_id = 'P00-0000001'").first()["postcode"] == "0800"


def test_load_shoppers_files_conforms(spark):
    folder = tempfile.mkdtemp(prefix="tillscope-csv-")
    _write(folder, "shoppers.csv", SHOPPER_FILE)
    got = sorted(tuple(r) for r in load_shoppers_files(spark, folder).collect())
    assert got == [
        ("P00-0000001", "0800", "NT", "M", 31, "credit", True),
        ("P00-0000002", "2000 ", "nsw", "f", 0, "Debit", False),
    ]


def test_purchase_files_read_both_ways_alike(spark):
    folder = tempfile.mkdtemp(prefix="tillscope-csv-")
    for name, lines in PURCHASE_FILES.items():
        _write(folder, name, lines)
    by_layout = load_purchases_files(spark, folder)
    lines = [(n, i + 1, line) for n, ls in PURCHASE_FILES.items() for i, line in enumerate(ls)]
    expected = load_purchases_csv(spark.createDataFrame(lines, FEED_LINES_SCHEMA))
    assert_same_rows(rows_of_spark(by_layout), rows_of_spark(expected))
    by_header = load_purchases_csv(read_feed_files(spark, folder))
    assert_same_rows(rows_of_spark(by_header), rows_of_spark(expected))
    rows = {r["cogs"]: r for r in by_layout.collect()}
    assert rows[10.0]["product_line"] in ('Home, "garden"', "Pantry staples")
    assert by_layout.where("date IS NULL").count() == 1
    assert by_layout.where("total = 0.0").count() == 1


def test_read_feed_files_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="tillscope-csv-")
    _write(folder, "purchases_1.csv", PURCHASE_FILES["purchases_1.csv"] + [""])
    got = sorted((r["line_no"], r["line"]) for r in read_feed_files(spark, folder).collect())
    assert [n for n, _ in got] == [1, 2, 3, 4]
    # The byte-order mark belongs to the file, not to its first line.
    assert got[0][1] == HEADER + "\r" and got[1][1].endswith("\r") and got[3][1] == ""


def test_large_files_are_numbered_over_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="tillscope-csv-")
    files = {name: [f"{name} {i} {'x' * (i % 90)}" for i in range(1, n + 1)] for name, n in (("a.csv", 20_000), ("b.csv", 7), ("c.csv", 9_000))}
    for name, lines in files.items():
        _write(folder, name, lines)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100000")
    try:
        lines = spark.read.text(folder)
        assert lines.rdd.getNumPartitions() > 5
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read_feed_files(spark, folder).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {(name, i): line for name, lines in files.items() for i, line in enumerate(lines, 1)}
