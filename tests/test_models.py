"""Segments form a stable k-means partition; loyalty scores are out of fold and useful."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillscope.operators.conform import conform_purchases
from tillscope.operators import models
from tillscope.operators.models import buyer_totals, customer_segments, customer_segments_profile, loyalty_calibration, loyalty_labels, predict_loyalty
from tillscope.plans import jobs
from tillscope.schemas import RAW_PURCHASES_SCHEMA, SHOPPERS_SCHEMA
from tillscope.sources.tables import read_purchases, read_shoppers


def _features(totals):
    rows = totals.select("person_id", "n_purchases", "total_spend").collect()
    f = {r["person_id"]: (math.log1p(r["n_purchases"]), math.log1p(max(r["total_spend"], 0.0))) for r in rows}
    out = {}
    for i in range(2):
        vals = [v[i] for v in f.values()]
        m = sum(vals) / len(vals)
        s = math.sqrt(sum((v - m) ** 2 for v in vals) / len(vals)) or 1.0
        for k, v in f.items():
            out.setdefault(k, [0.0, 0.0])[i] = (v[i] - m) / s
    return out


def _assert_stable(points, segments):
    members = {}
    for pid, seg in segments.items():
        members.setdefault(seg, []).append(points[pid])
    centres = {s: [sum(p[i] for p in ps) / len(ps) for i in range(2)] for s, ps in members.items()}
    for pid, seg in segments.items():
        p = points[pid]
        own = sum((p[i] - centres[seg][i]) ** 2 for i in range(2))
        for c in centres.values():
            assert own <= sum((p[i] - c[i]) ** 2 for i in range(2)) + 1e-9
    return centres


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_segments_are_a_stable_four_means_partition(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    seg = jobs.customer_segments_job(spark, folder)
    got = {r["person_id"]: r["segment"] for r in seg.collect()}
    totals = buyer_totals(read_shoppers(spark, folder), conform_purchases(read_purchases(spark, folder)))
    points = _features(totals)
    assert set(got) == set(points)
    assert len(got) == seg.count()
    centres = _assert_stable(points, got)
    assert len(centres) == 4 and set(got.values()) <= {0, 1, 2, 3}


def test_segments_on_few_points(spark):
    # Made-up shoppers: five buyers, two of them with identical behaviour.
    shoppers = spark.createDataFrame(
        [(f"P00-000000{i}", "2000", "NSW", "M", 30, "credit", True) for i in range(1, 7)], SHOPPERS_SCHEMA
    )
    spend = {1: [10.0], 2: [10.0], 3: [500.0, 700.0], 4: [5.0] * 6, 5: [-20.0]}
    rows = [
        (n * 10 + j, f"P00-000000{i}", "x", 1.0, 1, 0.0, t, "1/1/2020", "10:00", "Cash", 1.0, 4.76, 0.0, 5.0, None)
        for n, (i, ts) in enumerate(spend.items())
        for j, t in enumerate(ts)
    ]
    purchases = conform_purchases(spark.createDataFrame(rows, RAW_PURCHASES_SCHEMA))
    got = {r["person_id"]: r["segment"] for r in customer_segments(shoppers, purchases).collect()}
    assert len(got) == 5
    assert len(set(got.values())) == 4
    assert got["P00-0000001"] == got["P00-0000002"]


def test_profile_of_segments(spark):
    # Made-up buyers: two in one segment, one with a refund only.
    totals = spark.createDataFrame([("a", 1, 10.0), ("b", 3, 30.0), ("c", 1, -5.0)], "person_id string, n_purchases long, total_spend double")
    segments = spark.createDataFrame([("a", 0), ("b", 0), ("c", 2)], "person_id string, segment int")
    rows = sorted(tuple(r) for r in customer_segments_profile(segments, totals).collect())
    assert rows[0] == pytest.approx((0, 2, 2.0, 20.0, (math.log(2) + math.log(4)) / 2, (math.log(11) + math.log(31)) / 2))
    assert rows[1] == pytest.approx((2, 1, 1.0, -5.0, math.log(2), 0.0))


@pytest.mark.parametrize("folder_name", ["sf001"])
def test_loyalty_scores_every_id_out_of_fold(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    raw = read_shoppers(spark, folder)
    scores = jobs.predict_loyalty_job(spark, folder)
    assert scores.count() == raw.select("person_id").distinct().count()
    assert scores.select("person_id").distinct().count() == scores.count()
    assert scores.where((F.col("loyal_probability") < 0) | (F.col("loyal_probability") > 1)).count() == 0
    labelled = scores.join(loyalty_labels(raw), "person_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="loyal_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.60


def test_labels_need_agreeing_present_flags(spark):
    # Made-up shopper rows: agreeing copies, disagreeing copies, a missing flag.
    rows = [
        ("A", None, None, None, 1, None, True),
        ("A", None, None, None, 1, None, True),
        ("B", None, None, None, 1, None, True),
        ("B", None, None, None, 1, None, False),
        ("C", None, None, None, 1, None, None),
        ("D", None, None, None, 1, None, False),
    ]
    labels = {r["person_id"]: r["label"] for r in loyalty_labels(spark.createDataFrame(rows, SHOPPERS_SCHEMA)).collect()}
    assert labels == {"A": 1.0, "D": 0.0}


def test_calibration_groups_are_even_and_rising(spark, sf001):
    raw = read_shoppers(spark, sf001)
    rows = jobs.loyalty_calibration_job(spark, sf001).orderBy("decile").collect()
    n = loyalty_labels(raw).where("label IS NOT NULL").count()
    sizes = [r.n_customers for r in rows]
    assert [r.decile for r in rows] == list(range(1, 11)) and sum(sizes) == n
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    predicted = [r.mean_predicted for r in rows]
    assert predicted == sorted(predicted) and 0 <= predicted[0] and predicted[-1] <= 1
    share = lambda some: sum(r.n_customers * r.observed_rate for r in some) / sum(r.n_customers for r in some)
    assert share(rows[7:]) - share(rows[:3]) >= 0.15


@pytest.mark.parametrize("n", [0, 4, 10, 23])
def test_calibration_of_few_shoppers(spark, n):
    # Made-up scores; the label is true from the middle on.
    shoppers = spark.createDataFrame([(f"P{i:02}", None, None, None, 1, None, i >= n / 2) for i in range(n)], SHOPPERS_SCHEMA)
    scored = spark.createDataFrame([(f"P{i:02}", i // 3 / 10) for i in range(n)] + [("Q", 0.5)], "person_id string, loyal_probability double")
    got = sorted((r.decile, r.n_customers, r.mean_predicted, r.observed_rate) for r in loyalty_calibration(shoppers, scored).collect())
    at, expected = 0, []
    for decile in range(1, 11):
        size = n // 10 + (decile <= n % 10)
        own = range(at, at + size)
        if size:
            expected.append((decile, size, sum(i // 3 / 10 for i in own) / size, sum(i >= n / 2 for i in own) / size))
        at += size
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert [x for g in got for x in g[2:]] == pytest.approx([x for e in expected for x in e[2:]])


def test_buyer_totals_sum_days_on_more_tasks_as_purchases_grow(spark, monkeypatch, capsys):
    """Repeated days, undated and unmatched purchases; the customers are made up for the test."""
    monkeypatch.setattr(models, "ROWS_PER_TASK", 20)
    rows = [("A", float(i % 7) * 300, None if i % 3 else f"{1 + i % 5}/3/2020") for i in range(600)]
    rows += [("B", 0.1, "2/3/2020"), ("B", 0.2, "9/3/2020"), ("C", 5.0, None), (None, 1.0, None), ("other", 1.0, None)]
    purchases = spark.createDataFrame(rows, "customer_id string, total double, date string")
    shoppers = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), ("D",)], "person_id string")
    totals = buyer_totals(shoppers, purchases)
    hot = [total for who, total, _ in rows if who == "A"]
    expected = {
        ("A", 600, sum(hot), max(hot), sum(t > 1000 for t in hot), 5, 4),
        ("B", 2, 0.3, 0.2, 0, 2, 7),
        ("C", 1, 5.0, 5.0, 0, 0, None),
    }
    assert {tuple(r) for r in totals.collect()} == expected
    totals.explain()
    assert ", 31), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_loyalty_features_are_joined_on_more_tasks_as_shoppers_grow(spark, monkeypatch, capsys):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 20)
    people = [(f"C{i}", "NSW", "credit", "F", 30) for i in range(600)]
    shoppers = spark.createDataFrame(people, "person_id string, state string, account_type string, gender string, age int")
    purchases = spark.createDataFrame([("C1", 5.0, "2/3/2020")], "customer_id string, total double, date string")
    features = models.loyalty_features(shoppers, purchases)
    assert features.count() == 600
    features.explain()
    plan = capsys.readouterr().out
    assert ", 30), REPARTITION_BY_NUM" in plan
