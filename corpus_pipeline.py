"""From raw documents to token ids for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns the documents that go on, with all their columns; the last one returns
their token ids.  ``run`` applies them to a folder's documents and stores the
result of each step, so that none is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.benchmark_leaks import benchmark_leaks
from tillscope.llm.near_duplicates import near_duplicates
from tillscope.llm.quality_classifier import quality_scores
from tillscope.llm.quality_rules import quality_verdicts
from tillscope.llm.sentencepiece_codec import encode_documents
from tillscope.sources.shared import shared_folder


def _row(docs: DataFrame) -> Column:
    """A number for each different row, so that rows without an id or with a shared one are told apart."""
    return F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents, with the number of the row as their id."""
    return docs.select(_row(docs).alias("doc_id"), "text", "lang", "source")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers ``rejected`` has as ``doc_id``."""
    rejected = rejected.select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", _row(docs)).join(rejected, "_row", "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers of their language and source.

    Documents without text are too short.  Equal rows stay or go together.
    """
    return _without(docs, quality_verdicts(_numbered(docs)).where("NOT kept")).select(docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the folder's labels, takes for bad.

    Without labels of both good and bad documents of ``docs``, all stay.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    labels = docs.select("doc_id", _row(docs).alias("_row")).join(labels, "doc_id").select(F.col("_row").alias("doc_id"), "quality")
    return _without(docs, quality_scores(_numbered(docs), labels).where("NOT kept")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of equal rows.

    Documents without words have no near-duplicates.
    """
    left = _without(docs, near_duplicates(_numbered(docs)).where("NOT kept"))
    return left.dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark, wherever in the text."""
    return _without(docs, benchmark_leaks(_numbered(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of each document's SentencePiece pieces, as ``(doc_id, ids)``; none for an empty or missing text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # The executors still hold memory of the stages before, so few words are remembered.
    return encode_documents(docs.select("doc_id", "text"), model, remembered=100_000).select("doc_id", "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = shared_folder(spark)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
