"""Approximate operators stay within their stated error of the exact answers."""

import math

import pytest

from tests.compare import duck
from tillscope.plans import jobs

DAY = r"try_strptime(regexp_extract(date, '^[ \t]*(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y')::DATE"


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_distinct_by_weekday_within_5_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = dict(
        duck(folder).execute(
            f"""SELECT strftime({DAY}, '%a'), count(DISTINCT s.person_id)
                FROM purchases p JOIN shoppers s ON s.person_id = p.customer_id
                WHERE {DAY} IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = dict(jobs.approx_distinct_customers_by_weekday_job(spark, folder).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_distinct_by_month_within_5_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = dict(
        duck(folder).execute(
            f"""SELECT strftime({DAY}, '%Y-%m'), count(DISTINCT customer_id) FROM purchases
                WHERE {DAY} IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = dict(jobs.approx_distinct_customers_by_month_job(spark, folder).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_quantiles_rank_within_half_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = duck(folder).execute(
        f"""SELECT strftime({DAY}, '%a') AS d, total FROM purchases
            WHERE {DAY} IS NOT NULL AND total IS NOT NULL"""
    ).fetchall()
    by_day = {}
    for d, t in rows:
        by_day.setdefault(d, []).append(t)
    got = {r.days_of_week: (r.p50, r.p90) for r in jobs.approx_total_quantiles_by_weekday_job(spark, folder).collect()}
    assert set(got) == set(by_day)
    for d, values in by_day.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[d]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a quantile must be one of the day's totals"
            assert min(abs(r - target) for r in ranks) <= 0.005 * n


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_heavy_customers(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = dict(
        duck(folder).execute(
            """SELECT customer_id, count(*) / sum(count(*)) OVER () FROM purchases
               WHERE customer_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = dict(jobs.approx_heavy_customers_job(spark, folder).collect())
    for cid, share in exact.items():
        if share >= 0.01:
            assert cid in got
        if share < 0.009:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.001
