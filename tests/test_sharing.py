"""The shareable shopper table, against the same masking person by person."""

from collections import Counter

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tillscope.operators.conform import conform_shoppers
from tillscope.operators.sharing import shareable_shoppers
from tillscope.schemas import SHOPPERS_SCHEMA
from tillscope.sources.tables import read_shoppers


def person_by_person(shoppers, threshold=5):
    tidy = lambda text: None if text is None else text.strip(" ").upper()
    left = [
        ([tidy(r.postcode), tidy(r.state), tidy(r.gender), f"[{r.age // 5 * 5}-{r.age // 5 * 5 + 4}]"], (r.account_type, r.loyal_customer))
        for r in shoppers.collect()
    ]
    out = []
    for masked in (None, 0, 3, 2, 1):
        for cell, _ in left:
            if masked is not None:
                cell[masked] = "******"
        sizes = Counter(tuple(cell) for cell, _ in left)
        out += [(*cell, *rest) for cell, rest in left if sizes[tuple(cell)] > threshold]
        left = [(cell, rest) for cell, rest in left if sizes[tuple(cell)] <= threshold]
    return out, len(left)


@pytest.mark.parametrize("name", ["sf0001", "sf001", "odd"])
def test_like_person_by_person(spark, request, name):
    shoppers = conform_shoppers(read_shoppers(spark, request.getfixturevalue(name))).cache()
    got = rows_of_spark(shareable_shoppers(shoppers))
    expected, left_out = person_by_person(shoppers)
    assert_same_rows(got, expected)
    assert left_out <= 5 and len(got) + left_out == shoppers.count()
    assert min(Counter(row[:4] for row in got).values()) > 5


def shoppers(spark, *rows):
    # Made-up people, given as (how many, postcode, state, gender, age).
    people = [(f"P{i}-{n}", code, state, gender, age, "debit", True) for i, (count, code, state, gender, age) in enumerate(rows) for n in range(count)]
    return spark.createDataFrame(people, SHOPPERS_SCHEMA)


def test_case_blanks_and_nulls(spark):
    rows = shoppers(spark, (3, "2000 ", "nsw", "F", 20), (3, "2000", " NSW", "f", 24), (6, None, None, "M", 0), (5, "1", "VIC", "M", 31), (1, "2", "VIC", "M", 33))
    got = Counter(tuple(r)[:4] for r in shareable_shoppers(rows).collect())
    assert got == {("2000", "NSW", "F", "[20-24]"): 6, (None, None, "M", "[0-4]"): 6, ("******", "VIC", "M", "[30-34]"): 6}


def test_few_people_are_left_out(spark):
    assert shareable_shoppers(shoppers(spark, (5, "1", "VIC", "M", 31))).collect() == []
    assert shareable_shoppers(shoppers(spark)).collect() == []
