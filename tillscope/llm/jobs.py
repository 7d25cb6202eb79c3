"""The operators of this package over a data folder.

Each function takes ``(spark, folder)``, reads the tables it needs from the
folder's Parquet datasets and returns its result.  Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.benchmark_leaks import benchmark_leaks
from tillscope.llm.curve_shards import curve_shards
from tillscope.llm.item_search import search_items
from tillscope.llm.near_duplicates import near_duplicates
from tillscope.llm.nearest_vectors import best_matches
from tillscope.llm.periodic_runs import periodic_runs
from tillscope.llm.piece_counts import piece_counts, read_pieces
from tillscope.llm.quality_classifier import quality_scores
from tillscope.llm.quality_rules import quality_verdicts
from tillscope.llm.sentencepiece_codec import round_trip_digests
from tillscope.llm.token_files import read_token_files, write_token_files
from tillscope.llm.url_filter import Rule, host_of, hosts_under, judge_urls
from tillscope.sources.shared import shared_folder

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: A block list: a category and a domain in each line.
BLOCKED_DOMAINS = Path(__file__).with_name("blocked_domains.txt")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and digest what they read back as."""
    out = shared_folder(spark)
    write_token_files(_table(spark, folder, "documents"), out, _tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, out)


def sentencepiece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into pieces, decode them, and digest both."""
    return round_trip_digests(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards with close metadata; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "lang",
        "source",
    )
    out = curve_shards(rows, "doc_id", ["lang", "source", "size"], shards=8)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source"
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdicts of all documents."""
    return quality_verdicts(_table(spark, folder, "documents"))


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece token counts of all documents."""
    return piece_counts(_table(spark, folder, "documents"), *read_pieces(_tokenizer("piece_bpe_32k.model")))


def page_url_verdicts(spark: SparkSession, folder: str, block_list: Path = BLOCKED_DOMAINS) -> DataFrame:
    """All page URLs, judged by rules and by a file that lists blocked domains."""
    pages = _table(spark, folder, "pages")
    listed = [(line.split()[-1],) for line in block_list.read_text(encoding="utf-8").splitlines() if line.strip()]
    return judge_urls(pages, URL_RULES, hosts_under(pages.select(host_of(F.col("url")).alias("host")), spark.createDataFrame(listed, "host string")))


def ranked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=20)


def run_digests(docs: DataFrame) -> DataFrame:
    """How each document repeats itself: its strongest run, and digests of all runs and of the text without them.

    The strongest run has the most periods; the first of them, and of those at
    one place the one with the shortest period, counts.
    """
    stronger = lambda a, b: b.length * a.period - a.length * b.period
    first = F.array_sort("runs", lambda a, b: F.when(stronger(a, b) != 0, F.signum(stronger(a, b).cast("double"))).when(a.start != b.start, F.signum((a.start - b.start).cast("double"))).otherwise(F.signum((a.period - b.period).cast("double"))).cast("int"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    found = periodic_runs(docs).withColumn("best", F.get(first, 0))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors closest to every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return best_matches(vectors.where("vec_id % 100 = 0"), vectors, top=10)
