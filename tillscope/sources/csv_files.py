"""Reading delivered CSV files from storage.

Two ways in, for two kinds of delivery:

* files that share one column layout are read with Spark's CSV reader,
  which splits large files across tasks.  :func:`csv_scan` guesses types
  from the values (an extra pass over the data); :func:`read_csv_text`
  keeps every field as text, and the loaders then pick columns by header
  name and type them, so no guess can change a postcode or a time of day;
* files whose layouts differ (reordered, extra or missing columns) are read
  as numbered lines with :func:`read_feed_files` and parsed by each file's
  own header with :mod:`tillscope.sources.feeds`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators.conform import conformed_purchase_columns, fill_default
from tillscope.schemas import PURCHASE_CSV_NAMES, PURCHASE_TYPES, SHOPPER_CSV_NAMES, SHOPPER_TYPES
from tillscope.sources.feeds import BOM, text_as

# A Hive-style folder ``file_name=<name>`` as Spark's writer lays out files
# partitioned by name; otherwise the file's own name is used.
_NAMED_FOLDER = r"file_name=([^/]+)/[^/]*$"
_BASE_NAME = r"([^/]+)$"


def csv_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV files with a header line, each column's type guessed from its values.

    An empty field is null; a quote inside a quoted field is doubled.  Guessing reads the data once more and may turn
    a postcode into a number or a time into a timestamp; the loaders below
    avoid it.
    """
    df = spark.read.csv(path, header=True, inferSchema=True, sep=sep, quote='"', escape='"')
    return _without_bom(df)


def read_csv_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV files with a header line, every field as text; an empty field is null.

    All files must share the first file's column layout.
    """
    return _without_bom(spark.read.csv(path, header=True, inferSchema=False, sep=sep, quote='"', escape='"'))


def _without_bom(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def _typed(text: Column, sql_type: str) -> Column:
    return fill_default(text_as(sql_type, text), sql_type)


def load_shoppers_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Shopper CSV files to the conformed seven-column shopper table.

    Columns are picked by header name; a missing one raises an error.
    """
    raw = read_csv_text(spark, path, sep)
    return raw.select([_typed(F.col(h), SHOPPER_TYPES[c]).alias(c) for h, c in SHOPPER_CSV_NAMES.items()])


def load_purchases_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Purchase CSV files to the conformed thirteen-column purchase table.

    Columns are picked by their delivered header names; a missing one
    raises an error.
    """
    raw = read_csv_text(spark, path, sep)
    typed = raw.select([text_as(PURCHASE_TYPES[c], F.col(f"`{h}`")).alias(c) for h, c in PURCHASE_CSV_NAMES.items()])
    return typed.select(conformed_purchase_columns())


def landed_file_name(path: Column) -> Column:
    """The delivered name of a stored file: its ``file_name=`` folder, else its base name."""
    from_folder = F.url_decode(F.regexp_extract(path, _NAMED_FOLDER, 1))
    return F.when(from_folder != "", from_folder).otherwise(F.regexp_extract(path, _BASE_NAME, 1))


def placed_lines(text: DataFrame) -> DataFrame:
    """Lines of text files with their file and the split of it they were read in."""
    return text.select(
        landed_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(placed: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of :func:`placed_lines`, in the order they were read.

    Each task knows a line's place in its split; the line counts of a file's
    earlier splits, one row per split, give the rest.
    """
    split = ["path", "split_start"]
    lines = placed.withColumn("_at", F.monotonically_increasing_id())
    splits = lines.groupBy(*split).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*split, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(splits, split).select("file_name", line_no.cast("int").alias("line_no"), "line")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files under ``path`` as feed lines ``(file_name, line_no, line)``.

    Lines end at a newline; a carriage return before it stays part of the
    line, as in stored feed lines.  A byte-order mark is not part of the first
    line.  Large files are read by several tasks.
    """
    return number_lines(placed_lines(spark.read.text(path, lineSep="\n", recursiveFileLookup=True)))
