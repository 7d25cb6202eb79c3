"""Physical plans: no Python evaluation, no nested-loop or Cartesian joins,
single-pass labels, and scans that read only the columns a report needs."""

import contextlib
import inspect
import io

import pytest

from tillscope.plans import jobs

# Jobs that train models or checkpoint run Spark work while they are built;
# their plans are checked by their own tests' results instead.
EAGER = {
    "customer_segments_job", "predict_loyalty_job", "purchase_sequence_job", "running_spend_per_customer_job",
    "customer_report_job", "load_shoppers_csv_job", "load_purchases_csv_job", "quarantine_feed_lines_job",
}

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == jobs.__name__ and name not in EAGER
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_without_pair_loops(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["age_bands_job", "flag_loyalty_job", "spend_by_weekday_job"])
def test_labels_and_flags_take_one_pass(spark, sf0001, name):
    assert "Union" not in _plan(getattr(jobs, name)(spark, sf0001))


def test_flagship_reads_three_purchase_columns(spark, sf0001):
    plan = _plan(jobs.spend_by_weekday_job(spark, sf0001))
    assert "ReadSchema: struct<customer_id:string,total:double,date:string>" in plan
    assert "ReadSchema: struct<person_id:string>" in plan
