"""What the same customers buy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.text import plain_text


def product_line_pairs(purchases: DataFrame) -> DataFrame:
    """Pairs of product lines that a customer buys both of, and how much more often than by chance.

    A customer buys a line when any of its purchases has it; case of A to Z and
    outer spaces do not matter.  ``n_a``, ``n_b`` and ``n_both`` count distinct
    customers, and ``lift`` is ``n_both`` over what independent buying would
    give.  Purchases without a customer or a line are left out.

    Purchases are reduced to distinct customers and lines before anything is
    joined.  Lines travel as numbers, since some are long texts.  Pairs meet in
    a join, so no customer's lines are gathered in one list.
    """
    bought = purchases.select("customer_id", plain_text("product_line").alias("line")).dropna().distinct()
    lines = bought.groupBy("line").agg(F.count("*").alias("n"))
    # The checkpoint fixes the numbers.
    lines = lines.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    held = bought.join(lines, "line").select("customer_id", "id")
    others = held.select("customer_id", F.col("id").alias("other"))
    pairs = held.join(others, "customer_id").where("id < other").groupBy("id", "other").agg(F.count("*").alias("n_both"))

    one = lines.select("id", F.struct("line", "n").alias("x"))
    two = lines.select(F.col("id").alias("other"), F.struct("line", "n").alias("y"))
    named = pairs.join(one, "id").join(two, "other").select("n_both", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    customers = bought.agg(F.count_distinct("customer_id")).scalar()
    return named.select(
        F.col("a.line").alias("line_a"),
        F.col("b.line").alias("line_b"),
        F.col("a.n").alias("n_a"),
        F.col("b.n").alias("n_b"),
        "n_both",
        (F.col("n_both").cast("double") * customers / (F.col("a.n").cast("double") * F.col("b.n"))).alias("lift"),
    )
