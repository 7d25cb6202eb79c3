"""Outputs that jobs write, and rows that once broke them."""

import contextlib
import io
from datetime import datetime

from pyspark.sql import functions as F

from tillscope.operators import joins, models
from tillscope.plans import jobs
from tillscope.sources.feeds import raw_fields
from tillscope.sources.shared import shared_folder
from tillscope.streaming import purchases as streams
from tillscope.streaming import sinks


def _fields(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(raw_fields(F.col("line"))).first()[0]


def test_stray_quote_opens_a_field_to_the_end(spark):
    # Made up: a quote inside an unquoted field.
    assert _fields(spark, 'K1,5" pipe,10,7') == ["K1", '5" pipe,10,7']
    assert _fields(spark, 'a,"b,""c""",,d') == ["a", '"b,""c"""', "", "d"]


def test_line_of_100_000_quoted_fields(spark):
    assert len(_fields(spark, ",".join(['"x,y"'] * 100_000))) == 100_000


def test_pair_count_by_hand(spark):
    shoppers = spark.createDataFrame(
        [("a", "1", "NSW", "F", 20, "credit", True), ("b", "2", "VIC", "M", 30, "debit", False)],
        "person_id string, postcode string, state string, gender string, age int, account_type string, loyal_customer boolean",
    )
    purchases = spark.createDataFrame([("a",), ("a",), ("A",), (None,), ("b",)], "customer_id string")
    rows = {r.person_id: r.n_pairs for r in joins.not_equal_pair_count(shoppers, purchases).collect()}
    assert rows == {"a": 2, "b": 3}


def test_hot_customer_is_split_in_semi_and_anti_joins(spark):
    keep = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in keep}
    for k, v in keep.items():
        spark.conf.set(k, v)
    try:
        hot = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
        purchases = spark.range(0, 200_000, 1, 16).select(hot.alias("customer_id"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
        shoppers = spark.range(0, 5_000, 1, 4).select(F.col("id").cast("string").alias("person_id")).union(
            spark.createDataFrame([("hot",)], "person_id string")
        )
        for join in (joins.known_purchases, joins.orphan_purchases):
            df = join(purchases, shoppers)
            df.collect()
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                df.explain()
            assert "skew=true" in out.getvalue()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_segments_settle_however_many_rounds_it_takes(spark):
    # A long even line of points moves its boundaries a little in every round.
    points = spark.range(2_000).select(F.col("id").cast("string").alias("person_id"), (F.col("id") / 100.0).alias("x"), F.lit(0.0).alias("y"))
    rows = models.stable_kmeans(points, ["x", "y"], k=4).join(points, "person_id").collect()
    members = {s: [r.x for r in rows if r.segment == s] for s in {r.segment for r in rows}}
    centres = {s: sum(v) / len(v) for s, v in members.items()}
    assert len(members) == 4
    assert all(abs(r.x - centres[r.segment]) <= min(abs(r.x - c) for c in centres.values()) + 1e-9 for r in rows)


def test_each_day_closes_once_days_with_late_rows_only_included(spark, sf0001):
    sample = jobs.read_purchases(spark, sf0001).limit(1)
    landing, out = shared_folder(spark), shared_folder(spark)
    # Made-up sales: the 2nd is on time, the 1st arrives only after its limit.
    arrivals = [("2/3/2020", datetime(2020, 3, 2, 12)), ("9/3/2020", datetime(2020, 3, 9, 12)), ("1/3/2020", datetime(2020, 3, 20)), ("30/3/2020", datetime(2020, 4, 20))]
    for n, (date, at) in enumerate(arrivals):
        row = sample.withColumns({"invoice_id": F.lit(n).cast("bigint"), "date": F.lit(date), "received_at": F.lit(at)})
        row.coalesce(1).write.mode("append").parquet(landing)
    query = streams.run_daily_on_time(spark, landing, f"{out}/log", f"{out}/ckpt", files_per_trigger=1, closed=f"{out}/closed")
    query.awaitTermination(120)
    days = [(str(r.sale_date), r.n_rows, r.n_late) for r in sinks.read_batches(spark, f"{out}/closed").orderBy("sale_date").collect()]
    assert days == [("2020-03-01", 0, 1), ("2020-03-02", 1, 0), ("2020-03-09", 1, 0), ("2020-03-30", 0, 1)]
