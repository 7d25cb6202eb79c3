"""Operators over the conformed shopper table alone.

Postcode masking, age bands, age filters and the state-gender-age cells that
masking is based on.  Shoppers are expected to be conformed (see
:mod:`tillscope.operators.conform`): a missing age is already 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.schemas import SHOPPER_COLUMNS

# Text that replaces a masked postcode.
MASK = "******"

# The five coded age bands of the customer job: first age of each band.
CODED_BAND_STARTS = (15, 20, 30, 40, 50)

# Width of an age band in years.
BAND_WIDTH = 5

# Cells of more rows than this count as large for postcode masking.
CELL_THRESHOLD = 5

# The cell that postcode masking counts rows in.
CELL_KEYS = ("state", "gender", "age")


def band_label(low, high) -> Column:
    """``[low-high]`` label text."""
    return F.concat(F.lit("["), low.cast("string"), F.lit("-"), high.cast("string"), F.lit("]"))


def coded_age_band(age, starts=CODED_BAND_STARTS, width: int = BAND_WIDTH) -> Column:
    """Label of the coded band holding ``age``, or null outside all bands."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for lo in starts:
        label = F.lit(f"[{lo}-{lo + width - 1}]")
        cond = a.between(lo, lo + width - 1)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def complete_age_band(age, width: int = BAND_WIDTH) -> Column:
    """``[L-H]`` band for any age: L is age rounded down to a multiple of width."""
    a = F.col(age) if isinstance(age, str) else age
    low = (F.floor(a / F.lit(width)) * F.lit(width)).cast("bigint")
    return band_label(low, low + F.lit(width - 1))


def mask_postcode(shoppers: DataFrame, threshold: int = CELL_THRESHOLD, mask: str = MASK) -> DataFrame:
    """The customer job's postcode masking, kept exactly as it behaves.

    ``age`` becomes its decimal text.  A row is kept when state, gender and
    age text joined with no separator is longer than ``threshold``
    characters (a null in any of them drops the row), and kept rows get
    ``mask`` as postcode.  This is a length test on text, not a privacy
    measure: person_id stays, and rare cells are not protected.  See
    :func:`mask_small_cells` for masking by cell size.
    """
    cell_text = F.concat(F.col("state"), F.col("gender"), F.col("age").cast("string"))
    return (
        shoppers.where(F.length(cell_text) > threshold)
        .withColumn("age", F.col("age").cast("string"))
        .withColumn("postcode", F.lit(mask))
        .select(*SHOPPER_COLUMNS)
    )


def age_bands(shoppers: DataFrame, starts=CODED_BAND_STARTS, width: int = BAND_WIDTH) -> DataFrame:
    """Shoppers in the coded bands with their ``age_range``; all others dropped.

    One conditional expression labels every row in a single pass; rows whose
    age falls outside the bands get no label and are filtered out.
    """
    labelled = shoppers.withColumn("age_range", coded_age_band("age", starts, width))
    return labelled.where(F.col("age_range").isNotNull())


def age_bands_complete(shoppers: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Every shopper with a ``[L-H]`` age band; nobody is dropped."""
    return shoppers.withColumn("age_range", complete_age_band("age", width))


def customers_under_age(shoppers: DataFrame, age: int = 20) -> DataFrame:
    """Shoppers younger than ``age``; a missing age (now 0) is kept."""
    return shoppers.where(F.col("age") < age)


def exclude_under_age(shoppers: DataFrame, age: int = 20) -> DataFrame:
    """Shoppers aged ``age`` or more; a missing age (now 0) is removed."""
    return shoppers.where(F.col("age") >= age)


def cell_sizes(shoppers: DataFrame, keys=CELL_KEYS) -> DataFrame:
    """Rows and distinct people per state-gender-age cell; null is a value."""
    return shoppers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("person_id").alias("n_people"),
    )


def _mask_by_size(shoppers: DataFrame, keys, mask: str, mask_large: bool, threshold: int) -> DataFrame:
    # Sizes come from the same table, so their key columns get new names to
    # keep the self-join unambiguous.  Null-safe equality makes null a value.
    sizes = shoppers.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cell_rows"))
    sizes = sizes.select([F.col(k).alias(f"_cell_{k}") for k in keys] + ["_cell_rows"])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_cell_{k}"))
        cond = c if cond is None else cond & c
    joined = shoppers.join(sizes, cond, "inner")
    large = F.col("_cell_rows") > threshold
    hit = large if mask_large else ~large
    out = [
        F.when(hit, F.lit(mask)).otherwise(F.col("postcode")).alias("postcode")
        if c == "postcode"
        else F.col(c)
        for c in SHOPPER_COLUMNS
    ]
    return joined.select(out)


def mask_by_cell_size(
    shoppers: DataFrame, keys=CELL_KEYS, threshold: int = CELL_THRESHOLD, mask: str = MASK
) -> DataFrame:
    """Keep every row; mask the postcode where the row's cell has > threshold rows."""
    return _mask_by_size(shoppers, keys, mask, True, threshold)


def mask_small_cells(
    shoppers: DataFrame, keys=CELL_KEYS, threshold: int = CELL_THRESHOLD, mask: str = MASK
) -> DataFrame:
    """Keep every row; mask the postcode where the cell has <= threshold rows.

    This is the direction that protects rare, re-identifiable individuals.
    """
    return _mask_by_size(shoppers, keys, mask, False, threshold)


def age_band_counts_by_state(shoppers: DataFrame) -> DataFrame:
    """Shopper rows per state and coded age band."""
    return age_bands(shoppers).groupBy("state", "age_range").agg(F.count(F.lit(1)).alias("n_rows"))
