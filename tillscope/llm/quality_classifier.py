"""Document quality from two views that teach each other.

One classifier sees a text's content, the other its page metadata: source,
language, size and layout.  In each round, both judge all documents without a
label, and what one is sure of becomes training data for the other.  At the
end both are calibrated and combined on labelled documents kept aside, and
score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillscope.llm.shingles import word_hashes
from tillscope.llm.storage import stored, written

#: Labelled documents that the classifiers are fitted on if there are more, about; a quarter of them for calibration.
FIT_ROWS = 8_000
#: Documents that one view passes to the other in a round, for each class and on average.
PASSED_ROWS = 500
ROUNDS = 3
#: How sure a view must be to pass a document on.
SURE = 0.95

_WORD_BINS, _SOURCE_BINS, _LANG_BINS = 256, 64, 16
_TEXT_WIDTH, _PAGE_WIDTH = 256 + _WORD_BINS, _SOURCE_BINS + _LANG_BINS + 5


def _bytes_of_shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of each row's shares, as numbers from 0 to 255."""
    return np.round(255 * np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))).astype(np.uint8)


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 512):
            batch = whole.slice(start, 512)
            n = batch.num_rows
            text, page = np.zeros((n, _TEXT_WIDTH), np.uint8), np.zeros((n, _PAGE_WIDTH), np.uint8)
            hashes, bounds = word_hashes(batch["text"])
            owner = np.repeat(np.arange(n), np.diff(bounds))
            bins = np.bincount(owner * _WORD_BINS + (hashes % np.uint64(_WORD_BINS)).astype(np.int64), minlength=n * _WORD_BINS)
            text[:, 256:] = _bytes_of_shares(bins.reshape(n, _WORD_BINS))
            for i, (t, source, lang) in enumerate(zip(batch["text"].cast(pa.binary()), batch["source"], batch["lang"])):
                data = np.frombuffer(t.as_py() or b"", np.uint8)
                text[i, :256] = _bytes_of_shares(np.bincount(data, minlength=256)[None])[0]
                page[i, zlib.crc32((source.as_py() or "").encode()) % _SOURCE_BINS] = 255
                page[i, _SOURCE_BINS + zlib.crc32((lang.as_py() or "").encode()) % _LANG_BINS] = 255
                breaks = np.flatnonzero(data == 10)
                lines = np.diff(np.concatenate([[-1], breaks, [len(data)]])) - 1
                layout = [len(data), len(lines), lines.mean(), lines.max(), lines.std()]
                page[i, -5:] = np.minimum(255, 16 * np.log2(1 + np.array(layout)))
            columns = [pa.array([row.tobytes() for row in view], pa.binary()) for view in (text, page)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "content", "page"])


def _matrix(values: list[bytes] | pa.Array) -> np.ndarray:
    """Feature rows between 0 and 1, with a constant at the end."""
    rows = values if isinstance(values, list) else values.to_pylist()
    x = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1) / 255
    return np.hstack([x, np.ones((len(rows), 1))])


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, halving steps that do not help."""

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + ridge / 2 * w @ w)

    w = np.zeros(x.shape[1])
    now = loss(w)
    while True:
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > now:
            size /= 2
        new = loss(w - size * step)
        if now - new <= 1e-6 * abs(now):
            return w
        w, now = w - size * step, new


def _scores(weights: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = [pa.array(_matrix(batch[c]) @ w) for c, w in zip(("content", "page"), weights)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *scores], ["doc_id", "content_score", "page_score"])

    return run


_SCORES = "doc_id bigint, content_score double, page_score double"


def _share_of(seed: int) -> Column:
    """A fixed pseudo-random number from 0 to 1 for each ``doc_id``."""
    return F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5


def _features(views: DataFrame, chosen: DataFrame) -> list[Row]:
    """The rows of ``chosen``, some thousand documents, with their features, one for each document and in fixed order."""
    names = [c for c in chosen.columns if c != "doc_id"]
    first = F.min(F.struct("content", "page")).alias("v")
    found = views.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", *names).agg(first).select("doc_id", *names, "v.*")
    return sorted(found.collect(), key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id, *(r[c] for c in names)))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``(doc_id, content_score, page_score, quality, kept)`` for each row of ``docs``.

    ``docs`` has ``doc_id, text, lang, source``; ``labels(doc_id, quality)``
    says 1 for good and 0 for bad documents (other values and labels of
    unknown documents are ignored; of several labels the lowest counts).  The
    scores are the views' log-odds, ``quality`` the combined probability of a
    good document, and documents below ``least`` are not ``kept``.  Null texts
    count as empty, a null source or language as an empty one.  Repeated rows
    stay.  Without labels of both classes nothing can be learned: ``quality``
    is null and everything is kept.
    """
    columns = [F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")]
    views = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *columns).mapInArrow(_views, "doc_id bigint, content binary, page binary"))
    known = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("good"))
    # Ids alone decide who is chosen; features are fetched for those few.
    known = written(known.join(views.select("doc_id"), "doc_id", "left_semi"))
    some = _features(views, known.where(_share_of(-1) < FIT_ROWS / max(known.count(), 1)))
    good = np.array([float(r.good) for r in some])
    aside = np.arange(len(some)) % 4 == 0
    if min((good[aside] == v).sum() for v in (0, 1)) == 0 or len(set(good[~aside])) < 2:
        nothing = F.lit(None).cast("double")
        return views.select("doc_id", nothing.alias("content_score"), nothing.alias("page_score"), nothing.alias("quality"), F.lit(True).alias("kept"))

    labelled = {c: _matrix([r[c] for r in some]) for c in ("content", "page")}
    passed: dict[str, tuple[list[bytes], list[float]]] = {"content": ([], []), "page": ([], [])}
    limit = float(np.log(SURE / (1 - SURE)))
    share = good.mean()

    def fitted(view: str) -> np.ndarray:
        rows, classes = passed[view]
        x = np.vstack([labelled[view][~aside], _matrix(rows)]) if rows else labelled[view][~aside]
        return _fit(x, np.concatenate([good[~aside], classes]))

    for turn in range(ROUNDS):
        weights = (fitted("content"), fitted("page"))
        scores = views.mapInArrow(_scores(weights), _SCORES)
        told = lambda to, score: F.struct(F.lit(to).alias("to"), F.when(F.abs(score) >= limit, (F.col(score) > 0).cast("double")).alias("good"))
        sure = scores.select("doc_id", F.explode(F.array(told("page", "content_score"), told("content", "page_score"))).alias("p"))
        sure = written(sure.select("doc_id", "p.*").where("good IS NOT NULL").join(known, "doc_id", "left_anti"))
        # As many of each class as the labels have, so that the classes keep their shares.
        wanted = F.lit(0.0)
        for r in sure.groupBy("to", "good").agg(F.count("*").alias("n")).collect():
            most = 2 * PASSED_ROWS * (share if r.good else 1 - share)
            wanted = F.when((F.col("to") == r.to) & (F.col("good") == r.good), most / r.n).otherwise(wanted)
        for r in _features(views, sure.where(_share_of(turn) < wanted).distinct()):
            passed[r.to][0].append(r[r.to])
            passed[r.to][1].append(r.good)

    weights = (fitted("content"), fitted("page"))
    both = np.stack([labelled["content"] @ weights[0], labelled["page"] @ weights[1], np.ones(len(good))], axis=1)
    a, b, c = (float(v) for v in _fit(both[aside], good[aside], ridge=1e-3))
    odds = F.col("content_score") * a + F.col("page_score") * b + c
    scored = views.mapInArrow(_scores(weights), _SCORES).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return scored.withColumn("kept", F.col("quality") >= least)
