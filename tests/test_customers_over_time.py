"""Cohorts, baskets and id matches on a few made-up purchases, worked out by hand."""

import pytest

from tillscope.operators.baskets import product_line_pairs
from tillscope.operators.conform import conform_purchases
from tillscope.operators.profiles import cohort_retention
from tillscope.operators.quality import feed_shopper_changes, orphan_id_matches
from tillscope.schemas import RAW_PURCHASES_SCHEMA, SHOPPERS_SCHEMA


def shoppers(spark, *ids):
    return spark.createDataFrame([(i, "2000", "NSW", "F", 30, "debit", True) for i in ids], SHOPPERS_SCHEMA)


def purchases(spark, *rows):
    full = [(n, who, line, 1.0, 1, 0.0, total, date, "10:00", "Cash", 1.0, 4.76, 0.0, 5.0, None) for n, (who, line, total, date) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_PURCHASES_SCHEMA)


def test_cohorts_over_a_year_s_end(spark):
    rows = [("a", "30/11/2019"), ("a", "1/12/2019"), ("a", "31/12/2019"), ("a", "1/2/2020"), ("b", "1/11/2019"), ("b", "2/1/2020"), ("c", "5/1/2020"), ("c", "2020-03-01"), ("d", "########"), ("x", "1/1/2019"), (None, "1/1/2019")]
    bought = conform_purchases(purchases(spark, *((who, "Books", 1.0, date) for who, date in rows)))
    got = cohort_retention(shoppers(spark, "a", "a", "b", "c", "d"), bought).collect()
    assert sorted(map(tuple, got)) == [
        ("2019-11", 0, 2, 2, 1.0),
        ("2019-11", 1, 1, 2, 0.5),
        ("2019-11", 2, 1, 2, 0.5),
        ("2019-11", 3, 1, 2, 0.5),
        ("2020-01", 0, 1, 1, 1.0),
    ]


def test_lines_bought_together(spark):
    rows = [("a", "Books"), ("a", " books "), ("a", "Toys"), ("a", "FOOD"), ("b", "Toys"), ("b", "BOOKS"), ("c", "Food"), ("d", "Toys"), ("d", None), (None, "Toys")]
    got = product_line_pairs(purchases(spark, *((who, line, 1.0, None) for who, line in rows))).collect()
    assert sorted(map(tuple, got)) == [
        ("books", "food", 2, 2, 1, pytest.approx(1.0)),
        ("books", "toys", 2, 3, 2, pytest.approx(4 / 3)),
        ("food", "toys", 2, 3, 1, pytest.approx(2 / 3)),
    ]


def test_miswritten_ids_with_no_one_and_two_matches(spark):
    rows = [(" p1", 2.5), (" p1", 1.0), ("P1", 9.0), ("p2", 4.0), ("p 1", 5.0), (None, 1.0), ("p1\t", 1.0)]
    bought = conform_purchases(purchases(spark, *((who, "Books", total, None) for who, total in rows)))
    got = orphan_id_matches(bought, shoppers(spark, "P1", "P1", "P2", "P2 ", "q")).collect()
    assert sorted(map(tuple, got)) == [
        (" p1", 2, 3.5, 1, "P1"),
        ("p 1", 1, 5.0, 0, None),
        ("p1\t", 1, 1.0, 0, None),
        ("p2", 1, 4.0, 2, None),
    ]


def test_delivered_shoppers_that_are_new_or_differ(spark):
    known = shoppers(spark, "a", "b")
    sent = spark.createDataFrame(
        [("a", "2000", "NSW", "F", 30, "debit", True), ("b", "2000", "nsw", "F", 30, "debit", True), ("b", None, "NSW", "F", 30, "debit", True), ("A", "2000", "NSW", "F", 30, "debit", True), ("A", "2000", "NSW", "F", 30, "debit", True)],
        SHOPPERS_SCHEMA,
    )
    got = feed_shopper_changes(sent, known).collect()
    assert sorted(((r.person_id, r.postcode, r.state, r.status) for r in got), key=str) == [("A", "2000", "NSW", "new"), ("b", "2000", "nsw", "changed"), ("b", None, "NSW", "changed")]
