"""Parsing delivered CSV files that arrive as one table row per text line.

Feed files reach the platform as lines: ``(file_name, line_no, line)``.  A
file's first line is its header, and header names bind the fields of every
data line *by position*, so files may reorder, add or drop columns.  Parsing
happens on the lines themselves with built-in string functions, so every
file is parsed in parallel, line by line, and no file is ever gathered into
a single task:

* a leading byte-order mark and a trailing carriage return are removed;
* fields split on commas outside double quotes; a quoted field loses its
  quotes and doubled quotes inside become one;
* the header of each file is joined to its data lines by file name.

A data line is rejected, with a reason, when its file's header lacks a
required name (``missing_column``), when it is empty (``blank``), or when
its field count differs from the header's (``field_count``).  Accepted and
rejected lines together are all data lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.conform import conformed_purchase_columns, fill_default
from tillscope.schemas import PURCHASE_CSV_NAMES, PURCHASE_TYPES, SHOPPER_CSV_NAMES, SHOPPER_TYPES

# Byte-order mark that may start a file.
BOM = "﻿"

SHOPPER_PREFIX = "shoppers_"
PURCHASE_PREFIX = "purchases_"

# Rejection reasons, in the order they are tested.
MISSING_COLUMN = "missing_column"
BLANK = "blank"
FIELD_COUNT = "field_count"
NO_INVOICE = "no_invoice_id"

INVOICE_CSV_NAME = "Invoice ID"


def clean_line(line) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^" + BOM, ""), r"\r\z", "")


def raw_fields(text: Column) -> Column:
    """Fields of a CSV line as written, quotes still on.

    Cutting the line at its quotes leaves the text outside quotes in every
    other piece, from the first on.  Commas there become newlines, which a
    line cannot hold, and the joined line is cut at those.
    """
    outside = lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece)
    marked = F.array_join(F.transform(F.split(text, '"', -1), outside), '"')
    return F.when(text.contains('"'), F.split(marked, "\n", -1)).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """A field without its surrounding quotes, inner doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _unquote_all(fields: Column) -> Column:
    return F.transform(fields, unquote)


def split_lines(feed_lines: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Headers and data lines of the files whose name starts with ``prefix``.

    Returns ``(headers, data)``: one row per file with its header ``names``,
    and one row per data line with its cleaned ``text`` and raw field count.
    """
    files = feed_lines.where(F.col("file_name").startswith(prefix))
    cleaned = files.select("file_name", "line_no", "line", clean_line("line").alias("text"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), _unquote_all(raw_fields(F.col("text"))).alias("names")
    )
    data = cleaned.where(F.col("line_no") > 1)
    return headers, data


def _bind(feed_lines: DataFrame, prefix: str, required: list[str]) -> DataFrame:
    """Data lines with their header, fields and rejection reason (null if accepted)."""
    headers, data = split_lines(feed_lines, prefix)
    joined = data.join(headers, data["file_name"] == headers["_hfile"], "left")
    fields = _unquote_all(raw_fields(F.col("text")))
    has_all = F.lit(True)
    for name in required:
        has_all = has_all & F.coalesce(F.array_contains(F.col("names"), name), F.lit(False))
    reason = (
        F.when(~has_all, F.lit(MISSING_COLUMN))
        .when(F.col("text") == "", F.lit(BLANK))
        .when(F.size(fields) != F.size(F.col("names")), F.lit(FIELD_COUNT))
    )
    return joined.select("file_name", "line_no", "line", "names", fields.alias("fields"), reason.alias("reason"))


def field_by_name(name: str) -> Column:
    """The text of the field whose header name is ``name``; empty text is null."""
    value = F.get(F.col("fields"), F.array_position(F.col("names"), name) - 1)
    return F.when(value != "", value)


def text_as(sql_type: str, text: Column) -> Column:
    """Field text as ``sql_type``: whole numbers for int, ``true``/``false`` for boolean; else null."""
    if sql_type == "boolean":
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if sql_type == "int":
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    if sql_type == "double":
        return text.try_cast("double")
    return text


def quarantine_feed_lines(feed_lines: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every rejected data line of shopper and purchase files, with its reason.

    With ``keep=("line",)`` the line itself, as delivered, stands before the reason.
    """
    shoppers = _bind(feed_lines, SHOPPER_PREFIX, list(SHOPPER_CSV_NAMES))
    purchases = _bind(feed_lines, PURCHASE_PREFIX, list(PURCHASE_CSV_NAMES))
    both = shoppers.unionByName(purchases)
    return both.where(F.col("reason").isNotNull()).select("file_name", "line_no", *keep, "reason")


def load_shoppers_csv(feed_lines: DataFrame, keep: tuple = ()) -> DataFrame:
    """Accepted shopper lines as the conformed seven-column shopper table.

    ``keep`` names columns to carry along in front: ``file_name`` and ``line_no``.
    """
    bound = _bind(feed_lines, SHOPPER_PREFIX, list(SHOPPER_CSV_NAMES)).where(F.col("reason").isNull())
    cols = [F.col(c) for c in keep]
    for header, column in SHOPPER_CSV_NAMES.items():
        t = SHOPPER_TYPES[column]
        cols.append(fill_default(text_as(t, field_by_name(header)), t).alias(column))
    return bound.select(cols)


def load_purchases_csv(feed_lines: DataFrame) -> DataFrame:
    """Accepted purchase lines as the conformed thirteen-column purchase table."""
    bound = _bind(feed_lines, PURCHASE_PREFIX, list(PURCHASE_CSV_NAMES)).where(F.col("reason").isNull())
    typed = bound.select(
        [text_as(PURCHASE_TYPES[c], field_by_name(h)).alias(c) for h, c in PURCHASE_CSV_NAMES.items()]
    )
    return typed.select(conformed_purchase_columns())


def _invoices(lines: DataFrame) -> DataFrame:
    """Purchase lines with their ``invoice_id``, which must be a whole number, and reason."""
    bound = _bind(lines, PURCHASE_PREFIX, [INVOICE_CSV_NAME, *PURCHASE_CSV_NAMES])
    text = field_by_name(INVOICE_CSV_NAME)
    invoice = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    bound = bound.withColumn("invoice_id", invoice)
    reason = F.coalesce("reason", F.when(F.col("invoice_id").isNull(), F.lit(NO_INVOICE)))
    return bound.withColumn("reason", reason)


def load_invoices(lines: DataFrame) -> DataFrame:
    """Accepted purchase lines with ``file_name``, ``line_no``, ``invoice_id`` and the conformed columns."""
    accepted = _invoices(lines).where(F.col("reason").isNull())
    keys = ["file_name", "line_no", "invoice_id"]
    typed = [text_as(PURCHASE_TYPES[c], field_by_name(h)).alias(c) for h, c in PURCHASE_CSV_NAMES.items()]
    return accepted.select(*keys, *typed).select(*keys, *conformed_purchase_columns())


def quarantine_invoices(lines: DataFrame) -> DataFrame:
    """The purchase lines that :func:`load_invoices` rejects, with the reason."""
    return _invoices(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def quarantine_shoppers(lines: DataFrame) -> DataFrame:
    """The shopper lines that :func:`load_shoppers_csv` rejects, with the reason."""
    bound = _bind(lines, SHOPPER_PREFIX, list(SHOPPER_CSV_NAMES))
    return bound.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


_INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Types tried for a column, narrowest first: the test a value must pass and
# how the text becomes that type.
_INFERRED = (
    ("int", lambda t: t.rlike(_INTEGER_TEXT) & t.try_cast("int").isNotNull(), lambda t: t.try_cast("int")),
    ("bigint", lambda t: t.rlike(_INTEGER_TEXT) & t.try_cast("bigint").isNotNull(), lambda t: t.try_cast("bigint")),
    ("double", lambda t: t.try_cast("double").isNotNull(), lambda t: t.try_cast("double")),
    ("boolean", lambda t: F.lower(t).isin("true", "false"), lambda t: text_as("boolean", t)),
)


def csv_scan_inferred(feed_lines: DataFrame, prefix: str = "") -> DataFrame:
    """Read the files starting with ``prefix`` by their headers, guessing types.

    Columns are the union of all header names in order of first appearance
    (files lacking one give null), after ``file_name`` and ``line_no``.  Each
    column's type is the narrowest of int, bigint, double and boolean that
    every non-empty value fits; otherwise, or with no values at all, string.
    Blank and wrong-length lines are left out.  Guessing takes one
    aggregation pass over (name, value) cells grouped by name; only header
    names and one flag per (column, type) reach the driver, never rows.
    """
    headers, _ = split_lines(feed_lines, prefix)
    positions = headers.select(F.posexplode("names").alias("pos", "name"))
    first_seen = positions.groupBy("name").agg(F.min("pos").alias("pos"))
    names = [r["name"] for r in first_seen.orderBy("pos", "name").collect()]
    bound = _bind(feed_lines, prefix, []).where(F.col("reason").isNull())
    # One row per (name, value) of every accepted line, the value taken from
    # the first field of that name as field_by_name does; the checks then
    # run once per name, so the work is the same whatever the column count.
    cells = bound.select("names", "fields", F.posexplode("names").alias("_pos", "name")).where(
        F.array_position(F.col("names"), F.col("name")) == F.col("_pos") + 1
    )
    cell = F.get(F.col("fields"), F.col("_pos"))
    v = F.when(cell != "", cell)
    checks = [(F.count(v) > 0).alias("seen")] + [
        F.coalesce(F.bool_and(v.isNull() | test(v)), F.lit(True)).alias(f"fits_{j}")
        for j, (_, test, _) in enumerate(_INFERRED)
    ]
    flags = {r["name"]: r for r in cells.groupBy("name").agg(*checks).collect()}
    cols = [F.col("file_name"), F.col("line_no")]
    for n in names:
        value = field_by_name(n)
        expr = value
        found = flags.get(n)
        if found is not None and found["seen"]:
            for j, (_, _, convert) in enumerate(_INFERRED):
                if found[f"fits_{j}"]:
                    expr = convert(value)
                    break
        cols.append(expr.alias(n))
    return bound.select(cols)
