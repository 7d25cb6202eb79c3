"""Conforming raw tables: fixed types and the shop's defaults for missing values.

The customer job treats a missing number as zero and a missing loyalty flag
as false, and blanks out placeholder dates such as ``########``.  Text
columns pass through untouched: case, blanks and leading zeros are data, and
nothing is validated or corrected here (see the quality operators for that).
Conforming is one ``select`` of casts and ``coalesce``; it never drops a row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.schemas import (
    PURCHASE_COLUMNS,
    PURCHASE_TYPES,
    SHOPPER_COLUMNS,
    SHOPPER_TYPES,
)

# Value that stands in for a missing value of each type.
DEFAULTS = {"int": 0, "bigint": 0, "double": 0.0, "boolean": False}

# Text that marks a placeholder date.
PLACEHOLDER_MARKER = "#"


def fill_default(col: Column, sql_type: str) -> Column:
    """Null numbers become 0 (or 0.0) and null booleans false; text stays null."""
    if sql_type in DEFAULTS:
        return F.coalesce(col, F.lit(DEFAULTS[sql_type]).cast(sql_type))
    return col


def typed(name: str, sql_type: str) -> Column:
    """Column ``name`` cast to ``sql_type``; unreadable text becomes null."""
    return F.col(name).try_cast(sql_type)


def scrub_placeholder(col: Column, marker: str = PLACEHOLDER_MARKER) -> Column:
    """Null out a value that contains ``marker`` anywhere."""
    return F.when(~col.contains(marker), col)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Apply the missing-value defaults to every numeric and boolean column."""
    types = dict(df.dtypes)
    return df.select(
        [fill_default(F.col(c), types[c]).alias(c) if types[c] in DEFAULTS else F.col(c) for c in df.columns]
    )


def conform_shoppers(raw: DataFrame) -> DataFrame:
    """The seven shopper columns with fixed types and defaults, every row kept.

    A missing age becomes 0 and a missing loyalty flag false.
    """
    return raw.select(
        [fill_default(typed(c, SHOPPER_TYPES[c]), SHOPPER_TYPES[c]).alias(c) for c in SHOPPER_COLUMNS]
    )


def conformed_purchase_columns() -> list[Column]:
    """Expressions turning raw purchase columns into the thirteen conformed ones."""
    out = []
    for c in PURCHASE_COLUMNS:
        expr = fill_default(typed(c, PURCHASE_TYPES[c]), PURCHASE_TYPES[c])
        if c == "date":
            expr = scrub_placeholder(expr)
        out.append(expr.alias(c))
    return out


def conform_purchases(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """The thirteen purchase columns with fixed types and defaults, every row kept.

    Missing amounts become 0.0, a missing quantity 0, and a date containing
    ``#`` becomes null; other dates stay as written text.  ``keep`` names raw
    columns (such as ``invoice_id``) to carry along in front.
    """
    return raw.select([F.col(c) for c in keep] + conformed_purchase_columns())
