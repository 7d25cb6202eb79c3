"""Intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillscope.sources.shared import delivered, shared_folder


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared folder.

    What follows no longer depends on the tasks that made the rows, so a lost
    executor costs only its running tasks.  Spark removes the rows when no
    result needs them any more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, in compressed files and with a fresh query plan.

    For small tables, for values that compress well, and for loops, in which
    plans would otherwise grow from turn to turn.  The files stay until the
    cluster clears the folder.
    """
    return delivered(df, shared_folder(df.sparkSession))
