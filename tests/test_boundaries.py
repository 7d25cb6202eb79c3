"""The customer job's operators on hand-written rows at their boundaries.

All ids, amounts and dates here are made up.  2 January 2019 is a
Wednesday; 5 January 2019 a Saturday.
"""

import pytest

from tillscope.operators import customers, joins, spend
from tillscope.operators.conform import conform_purchases, conform_shoppers
from tillscope.schemas import RAW_PURCHASES_SCHEMA, SHOPPERS_SCHEMA

SHOPPERS = [
    ("K1", "2000", "NSW", "F", 19, "credit", True),
    ("K2", "0800", "NT", "M", 20, "debit", False),
    ("K3", "6000", "WA", "F", 27, "p_loan", None),
    ("K4", "2000", "NSW", "M", None, "credit", True),
    ("K5", "2000", "NSW", None, 54, "debit", True),
    ("K6", None, "NSW", "M", 55, "credit", None),
]

SALES = [
    ("K1", 1000.01, "2/01/2019"),
    ("K1", 1000.00, "5/1/2019"),
    ("K2", 100.00, "9/1/2019"),
    ("K2", 99.50, "16/01/2019"),
    ("K3", 40.00, "########"),
    ("K3", 60.00, "1/27/2019"),
    ("K4", None, "5/01/2019"),
    ("Z9", 10.00, "2/01/2019"),
    (None, 20.00, "2/01/2019"),
]


@pytest.fixture()
def tables(spark):
    shoppers = conform_shoppers(spark.createDataFrame(SHOPPERS, SHOPPERS_SCHEMA))
    rows = [
        (i, cust, None, None, None, None, total, date, None, None, None, None, None, None, None)
        for i, (cust, total, date) in enumerate(SALES)
    ]
    purchases = conform_purchases(spark.createDataFrame(rows, RAW_PURCHASES_SCHEMA))
    return shoppers, purchases


def _ids(df, col="person_id"):
    return sorted(r[col] for r in df.collect())


def test_mask_postcode_keeps_text_longer_than_five(tables):
    shoppers, _ = tables
    masked = customers.mask_postcode(shoppers)
    assert _ids(masked) == ["K1", "K6"]
    assert {r["postcode"] for r in masked.collect()} == {"******"}


def test_coded_age_bands_drop_the_gaps(tables):
    shoppers, _ = tables
    got = sorted((r["person_id"], r["age_range"]) for r in customers.age_bands(shoppers).collect())
    assert got == [("K1", "[15-19]"), ("K2", "[20-24]"), ("K5", "[50-54]")]


def test_under_age_counts_missing_age_as_zero(tables):
    shoppers, _ = tables
    assert _ids(customers.customers_under_age(shoppers)) == ["K1", "K4"]


def test_loyalty_flag_drops_exactly_1000(tables):
    shoppers, purchases = tables
    flagged = spend.flag_loyalty(shoppers, purchases).collect()
    assert len(flagged) == 6
    assert [(r["person_id"], r["total"]) for r in flagged if r["loyal_customer"]] == [("K1", 1000.01)]


def test_wednesday_cap_rows(tables):
    shoppers, purchases = tables
    rows = spend.cap_weekday_total(shoppers, purchases).collect()
    assert sorted(r["cap_total"] for r in rows) == [100.0, 1000.01]
    assert {r["total"] for r in rows} == {99}


def test_spend_by_weekday_uncapped_and_capped(tables):
    shoppers, purchases = tables
    plain = {r["days_of_week"]: r["total_spend"] for r in spend.spend_by_weekday(shoppers, purchases).collect()}
    assert plain == pytest.approx({"Wed": 1199.51, "Sat": 1000.0})
    capped = {
        r["days_of_week"]: r["total_spend"] for r in spend.capped_spend_by_weekday(shoppers, purchases).collect()
    }
    assert capped == pytest.approx({"Wed": 297.5, "Sat": 1000.0})


def test_joins(tables):
    shoppers, purchases = tables
    assert joins.join_shoppers_purchases(shoppers, purchases).count() == 7
    assert joins.join_not_equal(shoppers, purchases).count() == 41
    orphans = [r["customer_id"] for r in joins.orphan_purchases(purchases, shoppers).collect()]
    assert sorted(orphans, key=str) == [None, "Z9"]
    assert _ids(joins.inactive_customers(shoppers, purchases)) == ["K5", "K6"]


def test_cell_masks_at_five_and_six_rows(spark):
    # Made-up cells: six rows of (NSW, F, 30) and five of (VIC, M, 40), one repeated id.
    rows = [(f"A{i}", "2000", "NSW", "F", 30, "credit", True) for i in range(6)]
    rows += [(f"B{i % 4}", "3000", "VIC", "M", 40, "debit", False) for i in range(5)]
    shoppers = conform_shoppers(spark.createDataFrame(rows, SHOPPERS_SCHEMA))
    large = {r["state"]: r["postcode"] for r in customers.mask_by_cell_size(shoppers).collect()}
    small = {r["state"]: r["postcode"] for r in customers.mask_small_cells(shoppers).collect()}
    assert large == {"NSW": "******", "VIC": "3000"}
    assert small == {"NSW": "2000", "VIC": "******"}
    assert customers.mask_by_cell_size(shoppers).count() == 11


def test_empty_tables_give_empty_results(spark):
    shoppers = conform_shoppers(spark.createDataFrame([], SHOPPERS_SCHEMA))
    purchases = conform_purchases(spark.createDataFrame([], RAW_PURCHASES_SCHEMA))
    assert spend.spend_by_weekday(shoppers, purchases).count() == 0
    assert spend.flag_loyalty(shoppers, purchases).count() == 0
    assert joins.join_not_equal(shoppers, purchases).count() == 0
    assert joins.orphan_purchases(purchases, shoppers).count() == 0
    assert customers.mask_postcode(shoppers).count() == 0
