"""Loading delivered purchase CSV files as they land.

Files land whole in a folder.  Each micro-batch takes some whole files,
numbers their lines and runs the batch CSV loader and
quarantine over them (see :mod:`tillscope.sources.feeds`), so a file is
bound by its own header however its columns are ordered.  Accepted rows and
rejected lines go to two outputs, each written per micro-batch with
overwrite; Spark's file source log takes each file once, and a replayed
batch replaces its own earlier attempt.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.sources.csv_files import number_lines
from tillscope.sources.feeds import PURCHASE_PREFIX, load_purchases_csv, quarantine_feed_lines
from tillscope.streaming import sinks
from tillscope.streaming.sources import feed_file_stream, feed_line_stream


def purchase_file_batch(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted purchase rows and rejected lines of a micro-batch of delivered lines."""
    lines = number_lines(placed).where(F.col("file_name").startswith(PURCHASE_PREFIX))
    return load_purchases_csv(lines), quarantine_feed_lines(lines)


def run_purchase_files(
    spark: SparkSession,
    landing: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
):
    """Load purchase files from ``landing`` into ``output``, rejected lines into ``quarantine``."""

    def handle(placed: DataFrame, batch_id: int) -> None:
        placed = placed.persist()
        try:
            loaded, rejected = purchase_file_batch(placed)
            sinks.overwrite_batch(loaded, output, batch_id)
            sinks.overwrite_batch(rejected, quarantine, batch_id)
        finally:
            placed.unpersist()

    return sinks.write_batches(feed_file_stream(spark, landing, files_per_trigger), handle, checkpoint)


def run_rejected_lines(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_trigger: int | None = None
):
    """Collect the rejected lines of arriving shopper and purchase files in ``output``, with their reasons.

    ``landing`` is read with :func:`tillscope.streaming.sources.feed_line_stream`.
    """

    def handle(lines: DataFrame, batch_id: int) -> None:
        sinks.overwrite_batch(quarantine_feed_lines(lines, keep=("line",)), output, batch_id)

    return sinks.write_batches(feed_line_stream(spark, landing, files_per_trigger), handle, checkpoint)
