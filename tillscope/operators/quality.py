"""Data-quality checks on the raw tables.

Repeated rows and keys, missing values, the shapes of date text, broken
amount arithmetic, late arrivals, orphans and inactive shoppers.  Counting
distinct versions of a key is done in two grouping steps (distinct rows
first, then per key) so a key with many copies never has to be held in one
place; null equals null in both steps, as grouping treats it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.amounts import exact_sum
from tillscope.functions.dates import (
    DATE_PATTERN,
    calendar_date,
    date_fields,
    day_first_date,
    sale_timestamp,
)
from tillscope.functions.text import plain_text
from tillscope.operators.joins import purchase_ids
from tillscope.schemas import RAW_PURCHASE_COLUMNS, SHOPPER_COLUMNS

# Two amounts further apart than this break the table's arithmetic.
AMOUNT_TOLERANCE = 0.005

# Purchases arriving more than this many hours after the sale are late.
LATE_AFTER_HOURS = 48


def _versions(df: DataFrame, key: str, version_cols, extra_aggs=()) -> DataFrame:
    """Per key: rows, distinct versions over ``version_cols`` and extras; keys seen twice or more."""
    distinct_rows = df.groupBy(key, *[c for c in version_cols if c != key]).agg(
        F.count(F.lit(1)).alias("_rows"), *[a for a, _ in extra_aggs]
    )
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        *[b for _, b in extra_aggs],
    )
    return per_key.where(F.col("n_rows") > 1)


def duplicate_person_ids(raw_shoppers: DataFrame) -> DataFrame:
    """person_ids delivered more than once, with rows and distinct versions."""
    return _versions(raw_shoppers, "person_id", SHOPPER_COLUMNS)


def redelivered_invoices(raw_purchases: DataFrame) -> DataFrame:
    """Invoices in more than one row: rows, versions (received_at aside) and arrival span."""
    cols = [c for c in RAW_PURCHASE_COLUMNS if c != "received_at"]
    extra = [
        (F.min("received_at").alias("_first"), F.min("_first").alias("first_received_at")),
        (F.max("received_at").alias("_last"), F.max("_last").alias("last_received_at")),
    ]
    return _versions(raw_purchases, "invoice_id", cols, extra)


def dedupe_purchases(raw_purchases: DataFrame) -> DataFrame:
    """One row per distinct purchase row over all fifteen columns."""
    return raw_purchases.select(*RAW_PURCHASE_COLUMNS).distinct()


def _null_counts(df: DataFrame, table: str) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    stack = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(
        f"'{table}' AS table_name", "n_rows", f"stack({len(df.columns)}, {stack}) AS (column_name, n_nulls)"
    ).select("table_name", "column_name", "n_rows", F.col("n_nulls").cast("bigint"))


def null_profile(raw_shoppers: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Missing values per column of both raw tables; one scan of each table."""
    return _null_counts(raw_shoppers, "shoppers").unionByName(_null_counts(raw_purchases, "purchases"))


def date_shape(text) -> F.Column:
    """Shape of sale date text: how far the day-first reading holds.

    ``missing``, ``placeholder`` (contains ``#``), ``day_first``,
    ``month_first``, ``ambiguous`` (both readings valid and different),
    ``invalid`` (a/b/yyyy that is no date either way) or ``other``.
    """
    t = F.col(text) if isinstance(text, str) else text
    a, b, y = date_fields(t)
    day_ok = calendar_date(y, b, a).isNotNull()
    month_ok = calendar_date(y, a, b).isNotNull()
    return (
        F.when(t.isNull(), "missing")
        .when(t.contains("#"), "placeholder")
        .when(~t.rlike(DATE_PATTERN), "other")
        .when(day_ok & (~month_ok | (a == b)), "day_first")
        .when(day_ok & month_ok, "ambiguous")
        .when(month_ok, "month_first")
        .otherwise("invalid")
    )


def date_shape_counts(raw_purchases: DataFrame) -> DataFrame:
    """Purchase rows per date-text shape."""
    return raw_purchases.groupBy(date_shape("date").alias("shape")).agg(F.count(F.lit(1)).alias("n_rows"))


def amount_mismatches(raw_purchases: DataFrame, tol: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Rows whose cost, tax or total breaks the arithmetic; missing inputs never flag."""
    p, q, cogs, tax, total = (F.col(c) for c in ("unit_price", "quantity", "cogs", "tax_5pct", "total"))
    cogs_off = F.coalesce(F.abs(p * q - cogs) > tol, F.lit(False))
    tax_off = F.coalesce(F.abs(F.lit(0.05) * cogs - tax) > tol, F.lit(False))
    total_off = F.coalesce(F.abs(cogs + tax - total) > tol, F.lit(False))
    flagged = raw_purchases.select(
        "invoice_id",
        "received_at",
        cogs_off.alias("cogs_off"),
        tax_off.alias("tax_off"),
        total_off.alias("total_off"),
    )
    return flagged.where(F.col("cogs_off") | F.col("tax_off") | F.col("total_off"))


def hours_between(later, earlier) -> F.Column:
    """Hours from ``earlier`` to ``later`` timestamps, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def late_purchases(raw_purchases: DataFrame, hours: float = LATE_AFTER_HOURS, parse=day_first_date) -> DataFrame:
    """Rows that reached the platform more than ``hours`` after the sale.

    The sale instant is the day-first date at the row's time of day, in UTC;
    rows without both are left out.
    """
    sale_at = sale_timestamp(parse("date"), "time", midnight_default=False)
    timed = raw_purchases.select("invoice_id", "customer_id", sale_at.alias("sale_at"), "received_at")
    delay = hours_between(F.col("received_at"), F.col("sale_at"))
    # A row without a sale instant has no delay, so this one test also
    # leaves it out; Spark pushes it below the projection, and one test
    # parses the date and time once rather than once per condition.
    return timed.withColumn("delay_hours", delay).where(F.col("delay_hours") > hours)


def orphan_counts_by_date(orphans: DataFrame, parse=day_first_date) -> DataFrame:
    """Orphan purchase rows and spend per sale date; no date is its own group."""
    rows = orphans.select(parse("date").alias("sale_date"), "total")
    return rows.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_rows"), exact_sum("total").alias("total_spend")
    )


def inactive_rate_by_state(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per state as written: shopper rows, those without purchases, and their share."""
    ids = purchase_ids(purchases).withColumn("_bought", F.lit(True))
    flagged = shoppers.join(ids, shoppers["person_id"] == ids["customer_id"], "left")
    agg = flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_bought").isNull(), 1)).alias("n_inactive"),
    )
    return agg.withColumn("inactive_share", F.col("n_inactive") / F.col("n_rows"))


def feed_shopper_changes(loaded: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct loaded shopper rows that equal no shopper row, marked new or changed.

    Rows are compared in all seven columns with null equal to null.  A row
    is ``new`` when no shopper has its person_id, else ``changed``.
    """
    candidates = loaded.select(*SHOPPER_COLUMNS).distinct()
    known = shoppers.select([F.col(c).alias(f"_s_{c}") for c in SHOPPER_COLUMNS]).distinct()
    same = None
    for c in SHOPPER_COLUMNS:
        cond = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        same = cond if same is None else same & cond
    differing = candidates.join(known, same, "left_anti")
    ids = shoppers.select(F.col("person_id").alias("_known_id")).distinct()
    marked = differing.join(ids, differing["person_id"] == ids["_known_id"], "left")
    status = F.when(F.col("_known_id").isNull(), "new").otherwise("changed")
    return marked.select(*SHOPPER_COLUMNS, status.alias("status"))


def orphan_id_matches(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orphan customer ids with the shopper they belong to if only case or outer spaces differ.

    One row per id as written, with its purchase rows and their spend.
    ``n_matches`` counts the different person ids alike to it; ``person_id``
    names the shopper when there is exactly one.
    """
    written_ids = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("n_rows"), exact_sum("total").alias("total_spend")
    )
    people = shoppers.select("person_id").dropna().distinct()
    orphans = written_ids.join(people, F.col("customer_id") == F.col("person_id"), "left_anti")
    alike = people.groupBy(plain_text("person_id").alias("_plain")).agg(
        F.count("*").alias("_n"), F.min("person_id").alias("_person")
    )
    matched = orphans.join(alike, plain_text("customer_id") == F.col("_plain"), "left")
    return matched.select(
        "customer_id",
        "n_rows",
        "total_spend",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_matches"),
        F.when(F.col("_n") == 1, F.col("_person")).alias("person_id"),
    )
