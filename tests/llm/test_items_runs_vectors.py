"""Item search, periodic runs and vector search against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillscope.llm import item_search, nearest_vectors
from tillscope.llm.item_search import SearchPlan, search_items
from tillscope.llm.jobs import run_digests
from tillscope.llm.nearest_vectors import best_matches
from tillscope.llm.periodic_runs import find_runs, periodic_runs


def terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, items, top):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if i is not None]
    n, total = sum(length > 0 for *_, length in held), sum(length for *_, length in held)
    df = Counter(t for _, own, _ in held for t in own)
    for item, text in items:
        scores = []
        for doc, own, length in held:
            m = 75 + 25 * length * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if own[t]), doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1))


@pytest.mark.parametrize("block_terms", [20, 10_000])
def test_ranking_like_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(item_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(2)
    vocabulary = ["Thé", "a", "b1", "C", "d", *(f"w{i}" for i in range(60))]
    text = lambda most: rng.choice([" ", ", ", "\x00"]).join(rng.choice(vocabulary[: rng.choice([6, 65])]) for _ in range(rng.randint(0, most)))
    docs = [(i, text(80)) for i in range(700)] + [(900, "a b1"), (901, "a b1"), (902, None), (903, "")]
    items = [(i, text(40)) for i in range(25)] + [(30, None), (31, "..."), (32, "nowhere"), (33, "a a A b1")]
    got = search_items(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"), 20)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(docs, items, 20))


def test_items_share_their_sums():
    common = np.arange(1, 30, dtype=np.uint64)
    plan = SearchPlan([1, 2, 3], [np.append(common, np.uint64(100 + i)) for i in range(3)])
    values = np.arange(2.0 * len(plan.terms)).reshape(-1, 2)
    expected = [values[np.isin(plan.terms, [*common, 100 + i])].sum(axis=0) for i in range(3)]
    assert np.array_equal(plan.scores(values), expected)
    # 28 sums for what is common, and one more for each item.
    assert plan.size - len(plan.terms) == 28 and len(plan.item_symbols) == 6


def test_search_of_odd_documents(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, "two")], "item_id bigint, text string")
    assert [tuple(r)[:3] for r in search_items(odd_docs, items).orderBy("rank", "doc_id").collect()] == [(1, 1, 8)] * 2 + [(1, 2, 9)] * 2
    assert search_items(no_docs, items).collect() == search_items(odd_docs, items.limit(0)).collect() == []


def runs_by_force(words, least=24, times=3):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, times * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    """Made-up word sequences with runs inside runs."""
    words = [rng.randint(0, 3) for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 5)):
        a = rng.randint(0, len(words))
        words = words[:a] + words[a : a + rng.randint(1, 12)] * rng.randint(1, 7) + words[a:] * rng.randint(1, 2)
    return words[:900]


def test_runs_like_brute_force():
    rng = random.Random(7)
    for _ in range(600):
        words = repetitive(rng)
        for least in (6, 24):
            assert list(zip(*(x.tolist() for x in find_runs(np.array(words, np.int64), len(words), least)))) == runs_by_force(words, least)


def test_runs_of_documents(spark, odd_docs, no_docs):
    rng = random.Random(8)
    texts = {i: " ".join(f"w{w}" for w in repetitive(rng)) for i in range(200)} | {500: "a " * 3_000 + "b", 501: "A a " * 12, 502: "A a " * 11}
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    for i, text in texts.items():
        words = text.split()
        runs = runs_by_force(words) if i != 500 else [(0, 3_000, 1)]
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    odd = periodic_runs(odd_docs).collect()
    assert len(odd) == odd_docs.count() and not any(r.runs for r in odd)
    assert {r.collapsed for r in odd if r.doc_id in (5, 6, 7)} == {""}
    assert periodic_runs(no_docs).collect() == []


def test_strongest_run_comes_first(spark):
    rows = [(1, "x y " * 15 + "z " * 40 + "u v " * 20), (2, "z " * 24 + "y " + "z " * 24), (3, None)]
    got = {r.doc_id: tuple(r)[1:6] for r in run_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (3, 30, 40, 1, 40_000), 2: (2, 0, 24, 1, 24_000), 3: (0, None, None, None, None)}


def matches_by_force(queries, vectors, top):
    whole = lambda v: [math.floor(1024 * x) for x in v]
    sound = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    usable = [(i, whole(v)) for i, v in vectors if i is not None and sound(v)]
    for q, v in queries:
        if sound(v):
            scores = sorted((-sum(a * b for a, b in zip(whole(v), w)), i) for i, w in usable if i != q)
            yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:top], 1))


@pytest.mark.parametrize("block_rows", [50, 65_536])
def test_matches_like_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8)) * 3
    close = [(i, (centres[i % 12] + rng.normal(size=8) * 0.1).tolist()) for i in range(600)]
    copies = [(1_000 + i, centres[0].tolist()) for i in range(300)]
    odd = [(2_000, None), (2_001, [1.0, None]), (2_002, [float("nan")] * 8), (2_003, [float("inf")] * 8), (2_004, []), (2_005, [9.0]), (2_006, [3e6] * 8), (None, [1.0] * 8)]
    vectors = close + copies + odd + close[:3]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    queries = [v for v in close + copies + odd if v[0] is not None and v[0] % 20 < 7]
    got = best_matches(spark.createDataFrame(queries + queries[:2], table.schema), table, 10)
    assert sorted(map(tuple, got.collect())) == sorted(matches_by_force(queries, vectors, 10))


def test_groups_out_of_reach_are_left_out():
    rng = np.random.default_rng(1)
    centres = (np.eye(8) * 5_000).astype(np.int64)
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-50, 50, (400, 8))
    groups = nearest_vectors._Groups(centres)
    group, distance = groups.of(vectors)
    rows = [type("Summary", (), dict(cell=g, n=50, farthest=distance[group == g].max(), nearest=np.sort(distance[group == g])[:11].tolist())) for g in range(8)]
    groups.summarise(rows, 11)
    assert groups.reachable(vectors).sum(axis=1).tolist() == [1] * 400


def test_vectors_of_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, score string")
    some = spark.createDataFrame([(1, [1.0], "x")], empty.schema)
    assert best_matches(empty, some).collect() == best_matches(some, empty).collect() == best_matches(some, some).collect() == []
