"""Streaming jobs: final results equal the batch operators, across restarts.

Purchases land as small Parquet files built here; each test runs a stream
to the end, lands more files, runs it again from its checkpoint, and checks
that no row is lost or written twice - also when the last micro-batch is
replayed as after a crash between writing and committing it.  The customer
ids, amounts and dates below are made up for the tests.
"""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tillscope.operators import joins, spend
from tillscope.operators.conform import conform_purchases, conform_shoppers
from tillscope.operators.profiles import spend_per_customer
from tillscope.schemas import FEED_LINES_SCHEMA, RAW_PURCHASES_SCHEMA, SHOPPERS_SCHEMA
from tillscope.sources.feeds import load_purchases_csv, quarantine_feed_lines
from tillscope.streaming import feeds, sinks
from tillscope.streaming import purchases as streams

T0 = dt.datetime(2020, 3, 2, 9, 0, 0)


def _p(inv, cust, total, date, received, time="10:00", rating=5.0, payment="Cash"):
    return (inv, cust, "Pantry staples", 10.0, 1, 0.5, total, date, time, payment, 9.5, 4.76, 0.5, rating, received)


SHOPPERS = [
    ("P00-0000001", "2000", "NSW", "M", 30, "credit", True),
    ("P00-0000002", "3000", "VIC", "F", 18, "debit", None),
    ("P00-0000002", "3000", "VIC", "F", 19, "debit", False),  # repeated id: pairs twice
    ("P00-0000003", None, "QLD", None, None, "p_loan", True),
]

# First landing: a hot customer, an orphan, a null id, a lowercased id, an
# undated row and an exact total of 1000.
WAVE_1 = [
    _p(1, "P00-0000001", 100.0, "2/3/2020", T0),
    _p(2, "P00-0000001", 1000.0, "2/3/2020", T0 + dt.timedelta(minutes=5)),
    _p(3, "P00-0000001", 1500.5, "3/3/2020", T0 + dt.timedelta(days=1)),
    _p(4, "P00-0000002", 20.25, "02/03/2020", T0 + dt.timedelta(hours=2)),
    _p(5, "P99-9999999", 7.0, "2/3/2020", T0 + dt.timedelta(hours=3)),
    _p(6, None, 8.0, "2/3/2020", T0 + dt.timedelta(hours=4)),
    _p(7, "p00-0000001", 9.0, "########", T0 + dt.timedelta(hours=5)),
    _p(8, "P00-0000003", None, None, T0 + dt.timedelta(hours=6)),
]

# Second landing: an exact repeat, a re-delivery, a late row exactly at the
# 72-hour limit, one just before it, and an earlier copy of invoice 9 that
# arrives after its later copy.
WAVE_2 = [
    _p(1, "P00-0000001", 100.0, "2/3/2020", T0),
    _p(4, "P00-0000002", 20.25, "02/03/2020", T0 + dt.timedelta(days=3)),
    _p(9, "P00-0000002", 30.0, "1/3/2020", dt.datetime(2020, 3, 4, 0, 0, 0)),
    _p(10, "P00-0000001", 40.0, "1/3/2020", dt.datetime(2020, 3, 3, 23, 59, 59)),
    _p(11, "P00-0000003", 50.0, " 1/3/2020 10:00", T0 + dt.timedelta(days=2)),
]
WAVE_3 = [
    _p(9, "P00-0000002", 30.0, "1/3/2020", dt.datetime(2020, 3, 2, 12, 0, 0)),
    _p(9, "P00-0000002", 30.0, "1/3/2020", dt.datetime(2020, 3, 2, 12, 0, 0), rating=None),
]


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="tillscope-stream-test-")


def _land(spark, landing, rows, n):
    spark.createDataFrame(rows, RAW_PURCHASES_SCHEMA).coalesce(1).write.parquet(f"{landing}/wave={n}")


def _shoppers(spark):
    return spark.createDataFrame(SHOPPERS, SHOPPERS_SCHEMA)


def _all(spark, waves):
    return spark.createDataFrame([r for w in waves for r in w], RAW_PURCHASES_SCHEMA)


def _forget_last_commit(checkpoint):
    """Remove the newest batch commit, as if the query stopped before committing it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    checksum = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _run_waves(spark, run_dir, runner):
    """Land three waves, running the stream after each and replaying the last batch once."""
    landing = f"{run_dir}/landing"
    for n, wave in enumerate((WAVE_1, WAVE_2, WAVE_3)):
        _land(spark, landing, wave, n)
        runner(landing)
        if n == 1:
            _forget_last_commit(f"{run_dir}/ckpt")
            runner(landing)
    return landing


def test_ingest_resumes_without_loss_or_repeats(spark, run_dir):
    _run_waves(spark, run_dir, lambda land: streams.run_ingest(spark, land, f"{run_dir}/out", f"{run_dir}/ckpt", 1))
    got = spark.read.parquet(f"{run_dir}/out")
    expected = conform_purchases(_all(spark, (WAVE_1, WAVE_2, WAVE_3)), keep=streams.KEPT_COLUMNS)
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


@pytest.mark.parametrize("hot", [(), ("P00-0000001",)])
def test_orphans_equal_batch_anti_join(spark, run_dir, hot):
    s = _shoppers(spark)
    _run_waves(
        spark, run_dir, lambda land: streams.run_orphans(spark, land, s, f"{run_dir}/out", f"{run_dir}/ckpt", 1, hot)
    )
    got = spark.read.parquet(f"{run_dir}/out")
    allp = conform_purchases(_all(spark, (WAVE_1, WAVE_2, WAVE_3)), keep=streams.KEPT_COLUMNS)
    expected = joins.orphan_purchases(allp, conform_shoppers(s))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


@pytest.mark.parametrize("hot", [(), ("P00-0000001", "P00-0000002")])
def test_loyalty_flags_equal_batch(spark, run_dir, hot):
    s = conform_shoppers(_shoppers(spark))
    _run_waves(
        spark,
        run_dir,
        lambda land: streams.run_loyalty_flags(spark, land, s, f"{run_dir}/out", f"{run_dir}/ckpt", 1, hot),
    )
    expected = spend.flag_loyalty(s, conform_purchases(_all(spark, (WAVE_1, WAVE_2, WAVE_3))))
    got = spark.read.parquet(f"{run_dir}/out").select(*expected.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


@pytest.mark.parametrize("hot", [(), ("P00-0000002",)])
def test_weekday_spend_equals_batch(spark, run_dir, hot):
    s = conform_shoppers(_shoppers(spark))
    _run_waves(
        spark,
        run_dir,
        lambda land: streams.run_weekday_spend(spark, land, s, f"{run_dir}/out", f"{run_dir}/ckpt", 1, hot),
    )
    got = sinks.latest_per_key(spark, f"{run_dir}/out", ["days_of_week"])
    expected = spend.spend_by_weekday(s, conform_purchases(_all(spark, (WAVE_1, WAVE_2, WAVE_3))))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_customer_spend_equals_batch(spark, run_dir):
    s = conform_shoppers(_shoppers(spark))
    _run_waves(
        spark, run_dir, lambda land: streams.run_customer_spend(spark, land, s, f"{run_dir}/out", f"{run_dir}/ckpt", 1)
    )
    got = sinks.latest_per_key(spark, f"{run_dir}/out", ["person_id"])
    expected = spend_per_customer(s, conform_purchases(_all(spark, (WAVE_1, WAVE_2, WAVE_3))))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_daily_on_time_splits_at_the_limit(spark, run_dir):
    _run_waves(
        spark,
        run_dir,
        lambda land: streams.run_daily_on_time(
            spark, land, f"{run_dir}/out", f"{run_dir}/ckpt", 1, closed=f"{run_dir}/closed"
        ),
    )
    got = {r["sale_date"]: r for r in sinks.latest_per_key(spark, f"{run_dir}/out", ["sale_date"]).collect()}
    # 1 March: invoice 9 arrives at 00:00 on 4 March (late) and twice on 2 March;
    # invoice 10 arrives one second before the limit; invoice 11 at 09:00 on 4 March.
    march_1 = got[dt.date(2020, 3, 1)]
    assert (march_1["n_rows"], march_1["n_late"]) == (3, 2)
    assert march_1["total_spend"] == pytest.approx(30.0 + 30.0 + 40.0)
    # 2 March: invoice 4's re-delivery three days later is late.
    march_2 = got[dt.date(2020, 3, 2)]
    assert (march_2["n_rows"], march_2["n_late"]) == (6, 1)
    assert march_2["total_spend"] == pytest.approx(100.0 + 1000.0 + 20.25 + 7.0 + 8.0 + 100.0)
    assert got[dt.date(2020, 3, 3)]["n_rows"] == 1
    # The second landing moves the clock to 09:00 on 5 March, past the limits
    # of 1 and 2 March only; each closed day is written once, with the
    # on-time totals it had then.  The two copies of invoice 9 that arrive
    # afterwards with an earlier time still count in the running totals.
    closed = sinks.read_batches(spark, f"{run_dir}/closed").collect()
    assert sorted(r["sale_date"] for r in closed) == [dt.date(2020, 3, 1), dt.date(2020, 3, 2)]
    assert {r["sale_date"]: r["n_rows"] for r in closed} == {dt.date(2020, 3, 1): 1, dt.date(2020, 3, 2): 6}


def test_first_arrivals_keep_the_earliest_copy(spark, run_dir):
    _run_waves(spark, run_dir, lambda land: streams.run_first_arrivals(spark, land, f"{run_dir}/out", f"{run_dir}/ckpt", 1))
    got = {r["invoice_id"]: r for r in streams.read_first_arrivals(spark, f"{run_dir}/out").collect()}
    assert sorted(got) == list(range(1, 12))
    # The earlier copy of invoice 9 arrived last; of its two equal-time copies
    # the one with the missing rating (nulls first) wins.
    assert got[9]["received_at"] == dt.datetime(2020, 3, 2, 12, 0, 0)
    assert got[9]["rating"] is None
    assert got[4]["received_at"] == T0 + dt.timedelta(hours=2)
    # In-order arrivals are written once per invoice.
    log = sinks.read_batches(spark, f"{run_dir}/out")
    counts = {r["invoice_id"]: r["count"] for r in log.groupBy("invoice_id").count().collect()}
    assert all(v == 1 for k, v in counts.items() if k != 9)


# Feed files -----------------------------------------------------------------------

HEADER = "Invoice ID,CustomerID,Product line,Unit price,Quantity,Tax 5%,Total,Date,Time,Payment,cogs,gross margin percentage,gross income,Rating"
FILES = {
    # Byte-order mark, carriage returns and a quoted field with a comma and quotes.
    "purchases_a.csv": [
        "﻿" + HEADER + "\r",
        '1,P00-0000001,"Home, ""garden""",10,1,0.5,10.5,2/3/2020,10:00,Cash,10,4.76,0.5,7\r',
        "\r",
        "2,P00-0000002,Pantry staples,5,2,0.5,10.5,########,11:00,Card,10,4.76,0.5,8\r",
    ],
    # Reordered columns, a short line and a trailing blank line.
    "purchases_b.csv": [
        "CustomerID,Invoice ID,Total,Product line,Unit price,Quantity,Tax 5%,Date,Time,Payment,cogs,gross margin percentage,gross income,Rating",
        "P00-0000003,3,100,Electronics,95.24,1,4.76,1/3/2020,09:00,Card,95.24,4.76,4.76,",
        "P00-0000003,4,100",
        "",
    ],
    # No Rating column: every line is quarantined.
    "purchases_c.csv": [HEADER.rsplit(",", 1)[0], "5,P00-0000001,x,1,1,0.05,1.05,2/3/2020,10:00,Cash,1,4.76,0.05"],
    "shoppers_a.csv": ["person_id,postcode", "P00-0000001,2000"],
}


def _write_files(root, names):
    for name in names:
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(FILES[name]) + "\n")


def _feed_lines(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_feed_files_load_like_the_batch_loader(spark, run_dir):
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    run = lambda: feeds.run_purchase_files(
        spark, landing, f"{run_dir}/out", f"{run_dir}/quarantine", f"{run_dir}/ckpt", files_per_trigger=1
    )
    _write_files(landing, ["purchases_a.csv", "shoppers_a.csv"])
    run()
    _write_files(landing, ["purchases_b.csv", "purchases_c.csv"])
    run()
    _forget_last_commit(f"{run_dir}/ckpt")
    run()
    lines = _feed_lines(spark)
    loaded = sinks.read_batches(spark, f"{run_dir}/out").drop(sinks.BATCH_COLUMN)
    assert_same_rows(rows_of_spark(loaded), rows_of_spark(load_purchases_csv(lines)))
    rejected = sinks.read_batches(spark, f"{run_dir}/quarantine").drop(sinks.BATCH_COLUMN)
    expected = quarantine_feed_lines(lines).where(F.col("file_name").startswith("purchases_"))
    assert_same_rows(rows_of_spark(rejected), rows_of_spark(expected))
    assert loaded.count() == 3


def test_rejected_lines_are_collected_once(spark, run_dir):
    lines, landing = _feed_lines(spark), f"{run_dir}/landing"
    run = lambda: feeds.run_rejected_lines(spark, landing, f"{run_dir}/out", f"{run_dir}/ckpt", files_per_trigger=1)
    land = lambda rows: rows.coalesce(1).write.mode("append").parquet(landing)
    land(lines.where("file_name LIKE 'shoppers%'"))
    run()
    land(lines.where("file_name LIKE 'purchases%'"))
    run()
    _forget_last_commit(f"{run_dir}/ckpt")
    run()
    rejected = sinks.read_batches(spark, f"{run_dir}/out").drop(sinks.BATCH_COLUMN)
    expected = quarantine_feed_lines(lines).join(lines, ["file_name", "line_no"]).select("file_name", "line_no", "line", "reason")
    assert_same_rows(rows_of_spark(rejected), rows_of_spark(expected))
    assert {r.file_name[:5] for r in rejected.collect()} == {"shopp", "purch"}


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up rows: one hot id with many rows, repeated side keys, nulls.
    rows = [(i, "HOT" if i % 3 else f"C{i % 7}") for i in range(200)] + [(500, None), (501, "NONE")]
    side = [("HOT", 1), ("HOT", 2), ("C1", 3), ("C2", 4), (None, 5)]
    r = spark.createDataFrame(rows, "n int, k string")
    s = spark.createDataFrame(side, "key string, v int")
    plain = r.join(s, r["k"] == s["key"], how)
    salted = streams.salted_join(r, s, "k", "key", how, hot_ids=("HOT",), salt_buckets=5)
    assert_same_rows(rows_of_spark(salted.select(*plain.columns)), rows_of_spark(plain))


def test_inactive_shoppers_leave_as_their_first_purchase_arrives(spark, run_dir):
    s = conform_shoppers(_shoppers(spark))
    left = []

    def run(landing):
        streams.run_first_purchases(spark, landing, f"{run_dir}/out", f"{run_dir}/ckpt", 1)
        left.append(sorted(r.person_id for r in streams.read_inactive_shoppers(spark, f"{run_dir}/out", s).collect()))

    # An empty landing first: everybody is still on the list.
    _land(spark, f"{run_dir}/landing", [], "none")
    run(f"{run_dir}/landing")
    _land(spark, f"{run_dir}/landing", WAVE_1[:3] + WAVE_1[5:7], "first")
    run(f"{run_dir}/landing")
    _run_waves(spark, run_dir, run)
    assert left[0] == ["P00-0000001", "P00-0000002", "P00-0000002", "P00-0000003"]
    assert left[1] == ["P00-0000002", "P00-0000002", "P00-0000003"]
    assert left[2:] == [[]] * 4
    expected = joins.inactive_customers(s, conform_purchases(_all(spark, (WAVE_1, WAVE_2, WAVE_3))))
    assert expected.count() == 0


@pytest.mark.parametrize("hot_ids", [(), ("P00-0000001",)])
@pytest.mark.parametrize("job", [
    streams.orphans,
    streams.weekday_spend,
    streams.loyalty_flags,
])
def test_shoppers_do_not_pass_through_the_driver(spark, capsys, job, hot_ids):
    job(_all(spark, (WAVE_1,)), conform_shoppers(_shoppers(spark)), hot_ids=hot_ids).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("run", [
    streams.run_first_arrivals,
    streams.run_first_purchases,
    lambda spark, landing, *folders: streams.run_customer_spend(spark, landing, _shoppers(spark), *folders),
])
def test_state_per_invoice_or_customer_is_kept_on_disk(spark, run_dir, run):
    before = {key: spark.conf.get(key, None) for key in sinks.DISK_STATE}
    _land(spark, f"{run_dir}/landing", WAVE_1, "first")
    run(spark, f"{run_dir}/landing", f"{run_dir}/out", f"{run_dir}/ckpt")
    with open(f"{run_dir}/ckpt/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert {key: spark.conf.get(key, None) for key in sinks.DISK_STATE} == before
