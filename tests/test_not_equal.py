"""The not-equal join, produced from counts, equals the pairwise definition."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tillscope.operators import joins
from tillscope.plans import jobs
from tillscope.plans import reference_sql as sql
from tillscope.schemas import SHOPPER_COLUMNS


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_not_equal_join_matches_pairs_by_multiplicity(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = jobs.join_not_equal_job(spark, folder)
    cols = ", ".join(SHOPPER_COLUMNS)
    expected = rows_of_sql(
        duck(folder), f"SELECT {cols}, count(*) AS n FROM ({sql.NOT_EQUAL_PAIRS_SQL}) GROUP BY ALL"
    )
    counted = got.groupBy(*SHOPPER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(rows_of_spark(counted), expected)


def test_not_equal_and_equal_joins_cover_all_pairs(spark, sf001):
    shoppers = jobs.conform_shoppers_job(spark, sf001).count()
    purchases = jobs.conform_purchases_job(spark, sf001).where(F.col("customer_id").isNotNull()).count()
    equal = jobs.join_shoppers_purchases_job(spark, sf001).count()
    assert jobs.join_not_equal_job(spark, sf001).count() + equal == shoppers * purchases


def test_shuffled_shares_grow_with_shoppers_and_not_with_pairs(spark):
    counted = spark.createDataFrame([("A", 1_000_003), ("B", 10), ("C", 0), ("D", 101)], "person_id string, pairs bigint")
    shares = joins._pair_shares(counted, partitions=8, least=100)
    got = {r[0]: tuple(r)[1:] for r in shares.groupBy("person_id").agg(F.count("*"), F.sum("_len"), F.min("_len")).collect()}
    assert got == {"A": (8, 1_000_003, 124_996), "B": (1, 10, 10), "D": (2, 101, 1)}
