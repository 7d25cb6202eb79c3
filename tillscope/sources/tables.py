"""Readers for the Parquet tables of a data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
The readers return lazy DataFrames: Catalyst prunes the columns a query does
not use and pushes filters into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw customer master: one row per delivered customer record."""
    return read_table(spark, folder, "shoppers")


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales records, fifteen columns including ``received_at``."""
    return read_table(spark, folder, "purchases")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files, one row per text line."""
    return read_table(spark, folder, "feed_lines")


def read_resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV purchase files that the tills sent again, one row per text line."""
    return read_table(spark, folder, "resent_lines")
