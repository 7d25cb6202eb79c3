"""Rejecting documents whose text statistics are outliers for their language and source.

Besides fixed rules, each document is held against the others of its language
and source.  Its statistics (length, length of words, symbols, repeated words)
are transformed to be roughly normal, and their distance from the bulk of the
group counts.  Junk must not shape that bulk, so centre and covariance come
from the minimum-covariance-determinant estimate: the three quarters of the
group that lie closest together, found by repeatedly keeping the closest
documents and estimating anew, as long as the determinant falls.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import stored, written

#: Share of a group that shapes its estimate.
CORE = 0.75
#: Sources with fewer documents are judged by their whole language, and languages with fewer not at all.
LEAST_ROWS = 100
#: Groups whose estimates go to every executor, some 20 MB at most; beyond them, rows and estimates are shuffled.
MOST_GROUPS = 100_000
#: Squared robust distance, scaled to a median of 1, beyond which a document goes.
FARTHEST = 25.0
#: A determinant must fall by this share for another turn.
STEP = 0.02
#: Standard deviations that count as none: differences below them are no reason to reject.
LEAST_SPREAD = {"length": 0.5, "word_length": 0.5, "symbols": 0.05, "repeats": 0.1}

_DIMENSIONS = list(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(len(_DIMENSIONS)) for j in range(i + 1)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs at least twice.

    Windows are sorted as numbers whose high bits are the window's hash and
    whose low bits are its place, so equal windows become neighbours and keep
    their places.  Those with an equal neighbour are then compared by their
    words, since the hashes of very long texts have few bits left.
    """

    def count(words: Column, bits: Column) -> Column:
        shift = lambda way, value: F.call_function(way, value, bits)
        window = lambda w, i: shift("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))).bitwiseOR(i.cast("bigint"))
        windows = F.sort_array(F.slice(F.transform(words, window), 1, F.greatest(F.size(words) - 2, F.lit(0))))

        def places(sorted_windows: Column) -> Column:
            same = lambda w, i: shift("shiftright", w) == shift("shiftright", F.get(sorted_windows, i))
            twice = F.filter(sorted_windows, lambda w, i: F.coalesce(same(w, i - 1), F.lit(False)) | F.coalesce(same(w, i + 1), F.lit(False)))
            mask = shift("shiftleft", F.lit(1).cast("bigint")) - 1
            word = lambda w, k: F.get(words, (w.bitwiseAND(mask) + k).cast("int"))
            written_out = F.transform(twice, lambda w: F.struct(F.concat_ws(" ", *(word(w, k) for k in range(3))).alias("window"), w.bitwiseAND(mask).alias("place")))
            return _let(F.sort_array(written_out), really_twice)

        def really_twice(windows: Column) -> Column:
            same = lambda w, i: F.coalesce(w.window == F.get(windows, i).window, F.lit(False))
            return F.sort_array(F.transform(F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w.place))

        def covered(at: Column) -> Column:
            new = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)).cast("bigint"))
            return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, n: total + n)

        return _let(windows, lambda w: _let(places(w), covered))

    return _let(F.ceil(F.log2(F.size(words) + 2)).cast("int"), lambda bits: count(words, bits))


def text_statistics(text: Column) -> Column:
    """Counts over a whole text; null counts as empty.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (their
    characters), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words`` (words in three-word
    windows that the text has at least twice).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )


def _with_factors(estimates: DataFrame) -> DataFrame:
    """``estimates`` with the Cholesky factors ``f`` of each group's covariance, and its ``determinant``."""
    out = estimates
    for i, j in _PAIRS:
        rest = reduce(lambda a, b: a - b, (F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), F.col(f"c{i}{j}"))
        least = LEAST_SPREAD[_DIMENSIONS[i]] ** 2 / 4
        out = out.withColumn(f"f{i}{j}", F.sqrt(F.greatest(rest, F.lit(least))) if i == j else rest / F.col(f"f{j}{j}"))
    squares = [F.col(f"f{i}{i}") * F.col(f"f{i}{i}") for i in range(len(_DIMENSIONS))]
    return out.withColumn("determinant", reduce(lambda a, b: a * b, squares))


def _small(table: DataFrame, groups: int) -> DataFrame:
    """A table with a row for each of so many groups, to be broadcast if they are few."""
    return F.broadcast(table) if groups <= MOST_GROUPS else table


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance; null where the group has no estimate."""
    out = rows.join(estimates, "group", "left")
    for i, d in enumerate(_DIMENSIONS):
        rest = reduce(lambda a, b: a - b, (F.col(f"f{i}{k}") * F.col(f"y{k}") for k in range(i)), F.col(d) - F.col(f"m{i}"))
        out = out.withColumn(f"y{i}", rest / F.col(f"f{i}{i}"))
    distance = reduce(lambda a, b: a + b, (F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(_DIMENSIONS))))
    return out.select(*rows.columns, distance.alias("distance"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre, covariance and its determinant for each group of ``rows``."""
    least = [LEAST_SPREAD[d] ** 2 for d in _DIMENSIONS]
    means = [F.avg(d).alias(f"m{i}") for i, d in enumerate(_DIMENSIONS)]
    covs = [
        (F.covar_pop(_DIMENSIONS[i], _DIMENSIONS[j]) + F.lit(least[i] if i == j else 0.0)).alias(f"c{i}{j}") for i, j in _PAIRS
    ]
    return _with_factors(rows.groupBy("group").agg(*means, *covs))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``group`` of ``rows``."""
    middle = rows.groupBy("group").agg(*(F.percentile_approx(d, 0.5).alias(f"m{i}") for i, d in enumerate(_DIMENSIONS)))
    spread = [F.lit(LEAST_SPREAD[d] ** 2) for d in _DIMENSIONS]
    start = middle.select("*", *((spread[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS))
    best, falling = written(_with_factors(start).withColumn("determinant", F.lit(float("inf")))), True
    groups = best.count()
    while falling:
        measured = _with_distance(rows, _small(best, groups))
        cuts = measured.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("cut"))
        core = measured.join(_small(cuts, groups), "group").where("distance <= cut")
        new = _estimate(core)
        names = [c for c in new.columns if c != "group"]
        old = best.select("group", *(F.col(c).alias(f"old_{c}") for c in names))
        falls = F.col("determinant") < F.col("old_determinant") * (1 - STEP)
        chosen = [F.when(falls, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in names]
        both = written(new.join(old, "group").select("group", *chosen, falls.alias("falls")))
        best, falling = both.drop("falls"), not both.where("falls").isEmpty()
    return best


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` for each row.

    ``docs`` has ``doc_id, text, lang, source``.  ``base_failed`` marks texts of
    fewer than 50 words or with more than half of their words in repeated
    windows; they are not kept, and neither are outliers.  Null, empty and
    blank texts have no words and fail.  A null language or source counts as a
    value of its own.  Documents of small sources are judged by their whole
    language; those of languages with under ``LEAST_ROWS`` documents are kept
    unless they fail.  Repeated rows stay.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        text_statistics(F.col("text")).alias("s"),
    )
    counted = stored(counted.select("doc_id", "lang", "source", "s.*"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counted.withColumn("base_failed", failed).select(
        "*",
        F.log(F.col("n_words") + 1.0).alias("length"),
        (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbols"),
        F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))).alias("repeats"),
    )
    sizes = written(rows.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n")))
    of_source, of_language = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    large = F.coalesce(F.col("n") >= LEAST_ROWS, F.lit(False))
    rows = rows.join(_small(sizes, sizes.count()), ["lang", "source"], "left").withColumn("group", F.when(large, of_source).otherwise(of_language))
    rows = stored(rows.drop("n"))

    # Languages with a small source also need an estimate over all their documents.
    mixed = sizes.where(~large).select("lang").distinct().withColumn("mixed", F.lit(True))
    judged = rows.where("NOT base_failed").join(_small(mixed, mixed.count()), "lang", "left")
    groups = F.array_distinct(F.array_compact(F.array("group", F.when(F.col("mixed"), of_language))))
    judged = stored(judged.select(F.explode(groups).alias("group"), *_DIMENSIONS))
    estimates = robust_estimates(judged)
    n_groups = estimates.count()
    scales = _with_distance(judged, _small(estimates, n_groups)).groupBy("group").agg(
        F.percentile_approx("distance", 0.5).alias("middle"), F.count("*").alias("n")
    )
    far = (F.col("n") >= LEAST_ROWS) & (F.col("distance") > FARTHEST * F.greatest("middle", F.lit(1.0)))
    out = _with_distance(rows, _small(estimates, n_groups)).join(_small(scales, n_groups), "group", "left")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return out.select("doc_id", *names, (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"))
