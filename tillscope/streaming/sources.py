"""Streaming readers for landing folders.

A landing folder receives new files over time.  Spark's file source keeps a
log of the files it has taken in the query's checkpoint, so after a restart
it goes on with the files it has not seen, and each file is read once.
``files_per_trigger`` bounds the files one micro-batch takes; files are
taken oldest first.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscope.schemas import FEED_LINES_SCHEMA, RAW_PURCHASES_SCHEMA
from tillscope.sources.csv_files import placed_lines


def purchase_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw purchase rows (the fifteen stored columns) from Parquet files in ``landing``."""
    reader = spark.readStream.schema(RAW_PURCHASES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def feed_file_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of delivered CSV text files; ``csv_files.number_lines`` numbers those of a micro-batch.

    The file source takes whole files, so a file never straddles two
    micro-batches.  Files are read recursively, so a landing folder may hold
    the files themselves or one folder per file.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return placed_lines(reader.load(landing))


def feed_line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stored feed lines from Parquet files in ``landing``, each holding all lines of the deliveries in it."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)
