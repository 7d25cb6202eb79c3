"""Exactly-once outputs for streaming queries, and reading them back.

Spark's checkpoint records which input each micro-batch took and which
batches finished.  After a stop, the unfinished batch is run again with the
same input, so an output is exactly once when replaying a batch cannot
duplicate its rows:

* :func:`append_rows` uses the file sink, whose own commit log lists the
  files of finished batches; readers see only those;
* :func:`write_batches` hands each micro-batch to a function that writes
  into ``<output>/batch_id=<n>`` with overwrite, so a replay replaces the
  batch's earlier attempt.

:func:`latest_per_key` and :func:`read_batches` read these outputs back.
Streams here run with the *available now* trigger: every file present at
start is processed, in as many micro-batches as the source's limits allow,
and the query stops.  A scheduler starts it again for the next files.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"

# State with a row per invoice or customer outgrows the executors' memory, so
# it is kept on their disks; a micro-batch then stores its own changes only.
_STATE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold ``settings`` for the streaming queries started meanwhile, which keep them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def append_rows(stream: DataFrame, output: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Append a stream's rows as Parquet files to ``output``, exactly once."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _finish(query, wait)


def batch_folder(output: str, batch_id: int) -> str:
    """Folder holding micro-batch ``batch_id``'s rows."""
    return f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def overwrite_batch(rows: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    rows.write.mode("overwrite").parquet(batch_folder(output, batch_id))


def write_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    wait: bool = True,
    large_state: bool = False,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch of ``stream``.

    ``handle`` must be idempotent per batch id, as :func:`overwrite_batch` is.
    ``large_state`` keeps the stream's state on disk instead of in memory; a
    stream that goes on from a checkpoint keeps its state as it began.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with _settings(stream.sparkSession, DISK_STATE if large_state else {}):
        query = writer.start()
    return _finish(query, wait)


def write_updates(
    stream: DataFrame, output: str, checkpoint: str, wait: bool = True, large_state: bool = False
) -> StreamingQuery:
    """Write the rows each micro-batch of an aggregating stream changed.

    Each batch's changed rows go to their own folder; :func:`latest_per_key`
    gives the current value of every key.
    """
    return write_batches(
        stream, lambda rows, batch_id: overwrite_batch(rows, output, batch_id), checkpoint, "update", wait, large_state
    )


def read_batches(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """All rows written by :func:`overwrite_batch`, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(output)


def latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The last written row of every key of an update log.

    A key's rows are reduced with ``max_by`` on the batch id, which Spark
    aggregates partially before the shuffle.
    """
    log = read_batches(spark, output)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    last = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_last")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col("_last")[c].alias(c) for c in values])
