"""Exact money sums.

Summing doubles gives answers that depend on the order in which rows meet,
and that order changes with partitioning.  Amounts are therefore summed as
decimals, which add exactly in any order, and turned back into a double once
at the end.  Each double is converted through its shortest decimal text, so
``3.575`` is summed as 3.575 and not as its binary neighbour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Twelve decimal places hold any amount written with up to twelve decimals
# exactly; 26 integer digits leave room for sums over trillions of rows.
SUM_TYPE = "decimal(38,12)"


def exact_total(col) -> Column:
    """The amount as a decimal that sums exactly (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(SUM_TYPE)


def exact_sum(col) -> Column:
    """Order-independent sum of a double column, returned as a double.

    ``col`` may already be a decimal partial sum, as in two-level
    aggregations; the result is the same either way.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(SUM_TYPE)).cast("double")


def decimal_sum(col) -> Column:
    """Exact sum that stays a decimal, for partial sums that are summed again."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(SUM_TYPE)).cast(SUM_TYPE)
