"""Text statistics against plain Python, and verdicts on planted junk."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillscope.llm.quality_classifier import quality_scores
from tillscope.llm.quality_rules import quality_verdicts


def statistics(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(w, w[1:], w[2:]))
    times = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def documents(n=1_200):
    """Made-up prose, of which every tenth document is symbol noise."""
    rng = random.Random(3)
    for i in range(n):
        own = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(80, 400))]
        junk = i % 10 == 0
        yield i, " ".join(w + "%$#&" if junk else w for w in own), "en", f"s{i % 2}", 0 if junk else 1


SCHEMA = "doc_id bigint, text string, lang string, source string, quality int"


def test_statistics_of_odd_documents(odd_docs, no_docs):
    texts = dict(odd_docs.select("doc_id", "text").collect())
    texts[None] = texts[1]
    rows = quality_verdicts(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        expected = statistics(texts[r.doc_id])
        assert tuple(r)[1:6] == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0]) and r.kept == (not r.base_failed)
    assert quality_verdicts(no_docs).collect() == []


def test_noise_is_an_outlier(spark):
    docs = spark.createDataFrame(list(documents()), SCHEMA)
    verdicts = quality_verdicts(docs).join(docs.select("doc_id", "quality"), "doc_id")
    assert {(r.quality, r.kept) for r in verdicts.select("quality", "kept").distinct().collect()} == {(0, False), (1, True)}


def test_noise_in_a_small_source_beside_a_large_one(spark):
    docs = spark.createDataFrame(list(documents(600)), SCHEMA).withColumn("source", F.when(F.col("doc_id") < 560, "large").otherwise(F.concat(F.lit("small"), F.col("doc_id") % 2)))
    verdicts = quality_verdicts(docs).join(docs.select("doc_id", "quality"), "doc_id")
    assert {(r.quality, r.kept) for r in verdicts.select("quality", "kept").distinct().collect()} == {(0, False), (1, True)}


def test_no_repetition_among_millions_of_words(spark):
    # Hashes cut to the bits that so long a text leaves would agree by chance.
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3_999_999)), lambda i: F.concat(F.lit("w"), i)), " ")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("a").alias("source"))
    assert quality_verdicts(docs).select("n_words", "n_repeat_words").first() == (4_000_000, 0)


def test_classifier_on_documents_it_has_no_labels_for(spark):
    docs = spark.createDataFrame(list(documents()), SCHEMA)
    scored = quality_scores(docs, docs.where("doc_id < 400")).join(docs.select("doc_id", F.col("quality").alias("true")), "doc_id")
    held_out = scored.where("doc_id >= 400").select(F.avg(((F.col("quality") >= 0.5) == (F.col("true") == 1)).cast("int"))).first()[0]
    assert held_out >= 0.98


def test_classifier_without_use_of_labels(spark, odd_docs, no_docs):
    one_class = spark.createDataFrame([(1, 1), (1, 1), (None, 0), (4, None), (99, 0)], "doc_id bigint, quality int")
    rows = quality_scores(odd_docs, one_class).collect()
    assert len(rows) == odd_docs.count() and all(r.kept and r.quality is None for r in rows)
    assert quality_scores(no_docs, one_class).collect() == []


def test_classifier_with_odd_documents(spark, odd_docs):
    docs = spark.createDataFrame(list(documents(600)), SCHEMA).withColumn("doc_id", F.col("doc_id") + 100)
    columns = ["doc_id", "text", "lang", "source"]
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(2, 1), (2, 0), (None, 1), (5, 0)], "doc_id bigint, quality int"))
    rows = quality_scores(docs.select(columns).union(odd_docs.select(columns)), labels).collect()
    assert len(rows) == 600 + odd_docs.count() and all(0 <= r.quality <= 1 and r.kept == (r.quality >= 0.5) for r in rows)
    again = [r.quality for r in rows if r.doc_id == 2]
    assert len(again) == 2 and again[0] == again[1]
