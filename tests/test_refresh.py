"""The update run: every purchase row received is accounted for once."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillscope.functions.dates import day_first_date
from tillscope.operators.spend import spend_by_weekday
from tillscope.plans.refresh import refresh_customer_data
from tillscope.sources.feeds import load_invoices
from tillscope.sources.tables import read_feed_lines, read_purchases, read_resent_lines


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_every_row_has_one_outcome(spark, request, tmp_path, name):
    folder, out = request.getfixturevalue(name), str(tmp_path / "run")
    got = {(r.source, r.outcome): (r.n_rows, r.total_spend) for r in refresh_customer_data(spark, folder, out).collect()}
    written = lambda table: spark.read.parquet(os.path.join(out, table))

    # Each invoice is followed to the last source that delivered it.
    sources = {r.invoice_id: "purchases" for r in read_purchases(spark, folder).select("invoice_id").collect()}
    lines = {"feed_lines": read_feed_lines(spark, folder), "resent_lines": read_resent_lines(spark, folder)}
    for source, rows in lines.items():
        sources.update({r.invoice_id: source for r in load_invoices(rows).select("invoice_id").collect()})
    people = {r.person_id for r in written("shoppers").select("person_id").collect()}
    expected = defaultdict(list)
    for r in written("purchases").withColumn("day", day_first_date("date")).collect():
        outcome = "no_shopper" if r.customer_id not in people else "no_date" if r.day is None else "counted"
        expected[sources[r.invoice_id], outcome].append(r.total)
    used = {key: value for key, value in got.items() if key[1] not in ("rejected", "replaced")}
    assert used == {key: (len(totals), pytest.approx(sum(totals))) for key, totals in expected.items()}

    received = {s: rows.where(F.col("file_name").startswith("purchases_") & (F.col("line_no") > 1)).count() for s, rows in lines.items()}
    received["purchases"] = read_purchases(spark, folder).count()
    assert received == {s: sum(n for (source, _), (n, _) in got.items() if source == s) for s in received}
    assert all((total is None) == (outcome == "rejected") for (_, outcome), (_, total) in got.items())

    counted = sum(total for (_, outcome), (_, total) in got.items() if outcome == "counted")
    assert written("spend_by_weekday").agg(F.sum("total_spend")).first()[0] == pytest.approx(counted)
    again = spend_by_weekday(written("shoppers"), written("purchases")).agg(F.sum("total_spend")).first()[0]
    assert again == pytest.approx(counted)
    kinds = {r[0] for r in written("rejected_lines").select(F.substring_index("file_name", "_", 1)).distinct().collect()}
    assert kinds == {"purchases", "shoppers"}
