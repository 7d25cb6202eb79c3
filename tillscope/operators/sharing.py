"""A shopper table that can be given away."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.text import plain_code
from tillscope.operators.customers import CELL_THRESHOLD, MASK, complete_age_band

CELL = ["postcode", "state", "gender", "age_range"]

# What is masked first, for people whose cell is too small.
MASKING_ORDER = ["postcode", "age_range", "gender", "state"]


def shareable_shoppers(shoppers: DataFrame, threshold: int = CELL_THRESHOLD, mask: str = MASK) -> DataFrame:
    """Shoppers without ids, each in a cell of more than ``threshold`` people.

    A cell is a combination of postcode, state, gender and five-year age band,
    where case and outer spaces do not matter and null is a value.  People in
    smaller cells get their postcode masked and form new cells among themselves,
    then their age band, gender and state.  Those who still stand in a cell of
    ``threshold`` people or fewer are left out.

    The steps run on cells with their sizes, not on people.  Cells that meet in
    one step differ only in the column just masked, and each has ``threshold``
    people at most, so a window holds few rows per value of that column.
    """
    people = shoppers.select(
        F.struct(
            *[plain_code(c).alias(c) for c in CELL[:3]], complete_age_band("age").alias("age_range")
        ).alias("cell"),
        "account_type",
        "loyal_customer",
    )
    cells = people.groupBy("cell").agg(F.count("*").alias("n")).select("cell", "n", "cell.*")
    cells = cells.withColumn("published", F.col("n") > threshold)
    for column in MASKING_ORDER:
        cells = cells.withColumn(column, F.when(F.col("published"), F.col(column)).otherwise(mask))
        size = F.sum("n").over(Window.partitionBy("published", *CELL))
        cells = cells.withColumn("published", F.col("published") | (size > threshold))
    return people.join(cells.where("published"), "cell").select(*CELL, "account_type", "loyal_customer")
