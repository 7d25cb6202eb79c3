"""Streaming jobs over arriving purchase rows.

Each job is a transformation of the raw purchase stream plus a runner that
wires a landing folder, the transformation and an exactly-once sink
together (see :mod:`tillscope.streaming.sinks`), and a reader for the
job's current result.  Shoppers are a fixed table joined to the stream.

Joins to shoppers are stream-static joins.  Both sides are shuffled: a
broadcast would pass all shoppers through the driver again in every
micro-batch.  A shuffle would send all rows of a very frequent customer
id to one task of every micro-batch (adaptive execution does not split
partitions of streaming queries), so ids known to be hot can be passed as
``hot_ids``: their rows are spread over ``salt_buckets`` tasks and only
their few shopper rows are copied to each.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.amounts import exact_sum, exact_total
from tillscope.functions.dates import day_first_date, weekday_name
from tillscope.operators.conform import conform_purchases
from tillscope.operators.joins import inactive_customers, shopper_ids
from tillscope.operators.spend import LOYALTY_THRESHOLD
from tillscope.schemas import PURCHASE_COLUMNS, RAW_PURCHASE_COLUMNS, SHOPPER_COLUMNS
from tillscope.streaming import sinks
from tillscope.streaming.sources import purchase_stream

# Raw columns kept in front of the conformed purchase columns.
KEPT_COLUMNS = ("invoice_id", "received_at")

# A purchase is late when it arrives this long or more after 00:00 UTC of its sale date.
LATENESS_HOURS = 72

SALT_BUCKETS = 16


def conformed(raw: DataFrame) -> DataFrame:
    """``invoice_id``, ``received_at`` and the thirteen conformed purchase columns."""
    return conform_purchases(raw, keep=KEPT_COLUMNS)


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    rows_key: str,
    side_key: str,
    how: str,
    hot_ids=(),
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``rows`` to ``side`` on ``rows_key = side_key``, spreading hot keys.

    Without ``hot_ids`` this is a plain equi-join.  With them, a row of a
    hot key gets a salt from a hash of the whole row and the side's rows of
    that key are copied once per salt; other keys keep salt 0.  Inner, semi
    and anti joins give the same rows as the plain join.  Only ``side``'s
    rows of hot keys are copied, so the copy is bounded by the hot list.
    """
    if not hot_ids:
        return rows.join(side.hint("merge"), rows[rows_key] == side[side_key], how)
    hot = list(hot_ids)
    salt = F.when(
        F.col(rows_key).isin(hot), F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salt_buckets))
    ).otherwise(F.lit(0))
    salted_rows = rows.withColumn("_salt", salt)
    copies = F.when(F.col(side_key).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_side = side.withColumn("_side_salt", F.explode(copies))
    cond = (salted_rows[rows_key] == salted_side[side_key]) & (salted_rows["_salt"] == salted_side["_side_salt"])
    return salted_rows.join(salted_side.hint("merge"), cond, how).drop("_salt", "_side_salt")


# Row-by-row streams -------------------------------------------------------------


def orphans(raw: DataFrame, shoppers: DataFrame, hot_ids=()) -> DataFrame:
    """Conformed purchases whose customer id matches no shopper; null ids included."""
    ids = shopper_ids(shoppers)
    return salted_join(conformed(raw), ids, "customer_id", "person_id", "left_anti", hot_ids)


def loyalty_flags(raw: DataFrame, shoppers: DataFrame, threshold=LOYALTY_THRESHOLD, hot_ids=()) -> DataFrame:
    """Matched (shopper row, purchase) pairs flagged loyal above ``threshold``.

    Pairs of exactly ``threshold`` are dropped; the other pairs keep the
    twenty join columns with ``loyal_customer`` set to ``total > threshold``.
    """
    kept = conform_purchases(raw).where(F.col("total") != threshold)
    side = shoppers.select(*SHOPPER_COLUMNS)
    pairs = salted_join(kept, side, "customer_id", "person_id", "inner", hot_ids)
    flag = (F.col("total") > threshold).alias("loyal_customer")
    return pairs.select(
        *[flag if c == "loyal_customer" else F.col(c) for c in SHOPPER_COLUMNS], *PURCHASE_COLUMNS
    )


# Running aggregates --------------------------------------------------------------


def shopper_multiplicity(shoppers: DataFrame) -> DataFrame:
    """``person_id`` and ``copies``, the number of shopper rows holding it."""
    return (
        shoppers.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def weekday_spend(raw: DataFrame, shoppers: DataFrame, hot_ids=()) -> DataFrame:
    """Running spend per weekday of matched, dated purchases (update output).

    A purchase counts once per shopper row with its id, so it is joined to
    the id's number of shopper rows rather than to the rows themselves.
    """
    p = conform_purchases(raw)
    dated = p.select(
        "customer_id", weekday_name(day_first_date("date")).alias("days_of_week"), "total"
    ).where(F.col("days_of_week").isNotNull())
    matched = salted_join(dated, shopper_multiplicity(shoppers), "customer_id", "person_id", "inner", hot_ids)
    amount = exact_total("total") * F.col("copies")
    return matched.groupBy("days_of_week").agg(exact_sum(amount).alias("total_spend"))


def customer_spend(raw: DataFrame) -> DataFrame:
    """Running count, spend and first and last sale date per customer id (update output).

    Every non-null id is kept in the state; the sink keeps shopper ids only.
    """
    p = conform_purchases(raw)
    rows = p.select("customer_id", "total", day_first_date("date").alias("_d")).where(
        F.col("customer_id").isNotNull()
    )
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        exact_sum("total").alias("total_spend"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
    )


def sale_deadline(sale_date: Column, lateness_hours: int = LATENESS_HOURS) -> Column:
    """The moment a sale date's lateness limit passes: its 00:00 UTC plus the limit."""
    return F.to_timestamp(sale_date) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_hours))


def daily_on_time(raw: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Running per-sale-date counts and spend of on-time rows, late rows apart (update output).

    A row is late when it arrives ``lateness_hours`` or more after 00:00 UTC
    of its sale date.  Lateness is decided per row from its own arrival
    time, so a day's on-time totals stop changing once its limit has passed
    and late rows only add to ``n_late``, in whichever micro-batch they
    arrive.  Sale dates come from the sender's text and can lie in the
    future, so a watermark on them could close days early and drop on-time
    rows; the state instead holds one small row per sale date.
    """
    p = conformed(raw)
    d = day_first_date("date")
    rows = p.select(d.alias("sale_date"), "total", "received_at").where(F.col("sale_date").isNotNull())
    late = F.col("received_at") >= sale_deadline(F.col("sale_date"), lateness_hours)
    return rows.groupBy("sale_date").agg(
        F.count(F.when(~late, 1)).alias("n_rows"),
        exact_sum(F.when(~late, F.col("total")).otherwise(F.lit(0.0))).alias("total_spend"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max("received_at").alias("last_arrival"),
    )


# Order in which copies of an invoice compete: arrival first, then the
# other columns in table order (nulls first, as Spark orders structs).
_ARRIVAL_ORDER = ["received_at"] + [c for c in RAW_PURCHASE_COLUMNS if c not in ("invoice_id", "received_at")]


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Per invoice, the earliest-arriving row so far and the batch it came in (update output).

    The state keeps one row per invoice: the least of its copies in
    (``received_at``, other columns) order, tagged with the arrival time of
    its micro-batch.  ``_seen`` is the current batch's time, so a row whose
    tag equals it became the invoice's first arrival in this batch.
    """
    tagged = raw.withColumn("_batch_at", F.current_timestamp())
    return tagged.groupBy("invoice_id").agg(
        F.min(F.struct(*_ARRIVAL_ORDER, "_batch_at")).alias("_first"),
        F.max("_batch_at").alias("_seen"),
    )


def _new_first_arrivals(rows: DataFrame) -> DataFrame:
    fresh = rows.where(F.col("_first._batch_at") == F.col("_seen"))
    return fresh.select(*[F.col(f"_first.{c}").alias(c) if c != "invoice_id" else F.col(c) for c in RAW_PURCHASE_COLUMNS])


# Runners and readers --------------------------------------------------------------


def run_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_trigger=None):
    """Append conformed purchases from ``landing`` to ``output``, exactly once."""
    return sinks.append_rows(conformed(purchase_stream(spark, landing, files_per_trigger)), output, checkpoint)


def run_orphans(
    spark: SparkSession, landing: str, shoppers: DataFrame, output: str, checkpoint: str, files_per_trigger=None, hot_ids=()
):
    """Append arriving orphan purchases to ``output``, exactly once."""
    stream = orphans(purchase_stream(spark, landing, files_per_trigger), shoppers, hot_ids)
    return sinks.append_rows(stream, output, checkpoint)


def run_loyalty_flags(
    spark: SparkSession, landing: str, shoppers: DataFrame, output: str, checkpoint: str, files_per_trigger=None, hot_ids=()
):
    """Append flagged matched pairs to ``output`` as purchases arrive, exactly once."""
    stream = loyalty_flags(purchase_stream(spark, landing, files_per_trigger), shoppers, hot_ids=hot_ids)
    return sinks.append_rows(stream, output, checkpoint)


def run_weekday_spend(
    spark: SparkSession, landing: str, shoppers: DataFrame, output: str, checkpoint: str, files_per_trigger=None, hot_ids=()
):
    """Keep spend per weekday current in ``output``'s update log."""
    stream = weekday_spend(purchase_stream(spark, landing, files_per_trigger), shoppers, hot_ids)
    return sinks.write_updates(stream, output, checkpoint)


def run_customer_spend(
    spark: SparkSession, landing: str, shoppers: DataFrame, output: str, checkpoint: str, files_per_trigger=None
):
    """Keep each shopper id's count, spend and sale-date range current in ``output``'s update log."""
    ids = shopper_ids(shoppers)

    def handle(rows: DataFrame, batch_id: int) -> None:
        known = rows.join(ids.hint("merge"), rows["customer_id"] == ids["person_id"], "left_semi")
        sinks.overwrite_batch(known.withColumnRenamed("customer_id", "person_id"), output, batch_id)

    stream = customer_spend(purchase_stream(spark, landing, files_per_trigger))
    return sinks.write_batches(stream, handle, checkpoint, "update", large_state=True)


DAY_COLUMNS = ["sale_date", "n_rows", "total_spend", "n_late"]


def run_daily_on_time(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_trigger=None,
    lateness_hours=LATENESS_HOURS,
    closed: str | None = None,
):
    """Keep per-day on-time spend and late counts current in ``output``'s update log.

    With ``closed``, each micro-batch also writes there the days past their
    lateness limit that are not closed yet - the arrival clock being the
    latest ``received_at`` seen - with their final on-time totals, so every
    day is closed once, days with late rows only included.  Late rows for a closed day
    still add to its ``n_late`` in the update log.  What a micro-batch must
    know of earlier ones is one row per sale date, kept beside the checkpoint,
    so its cost does not grow with the number of micro-batches.
    """
    stream = daily_on_time(purchase_stream(spark, landing, files_per_trigger), lateness_hours)
    if closed is None:
        return sinks.write_updates(stream, output, checkpoint)

    state = f"{checkpoint.rstrip('/')}/days"

    def handle(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        try:
            changed = rows.select(*DAY_COLUMNS, "last_arrival")
            sinks.overwrite_batch(changed, output, batch_id)
            days = changed.withColumn("closed_in", F.lit(None).cast("bigint"))
            if batch_id:
                known = rows.sparkSession.read.parquet(sinks.batch_folder(state, batch_id - 1))
                days = _newest_days(known, days)
            # Microseconds since the epoch are free of time zones.
            clock = days.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
            due = F.unix_micros(sale_deadline(F.col("sale_date"), lateness_hours)) <= F.lit(clock)
            closed_in = F.coalesce("closed_in", F.when(due, F.lit(batch_id).cast("bigint")))
            sinks.overwrite_batch(days.withColumn("closed_in", closed_in), state, batch_id)
            now = rows.sparkSession.read.parquet(sinks.batch_folder(state, batch_id))
            sinks.overwrite_batch(now.where(F.col("closed_in") == batch_id).select(*DAY_COLUMNS), closed, batch_id)
        finally:
            rows.unpersist()

    return sinks.write_batches(stream, handle, checkpoint, "update")


def _newest_days(known: DataFrame, changed: DataFrame) -> DataFrame:
    """Each day's newest totals, and the micro-batch that closed it, if any."""
    both = known.withColumn("_new", F.lit(0)).unionByName(changed.withColumn("_new", F.lit(1)))
    totals = [c for c in DAY_COLUMNS if c != "sale_date"] + ["last_arrival"]
    newest = F.max_by(F.struct(*totals), "_new").alias("_newest")
    return both.groupBy("sale_date").agg(newest, F.max("closed_in").alias("closed_in")).select("sale_date", "_newest.*", "closed_in")


def run_first_arrivals(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_trigger=None):
    """Write each invoice's first arrival to ``output`` once, as it arrives."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        sinks.overwrite_batch(_new_first_arrivals(rows), output, batch_id)

    stream = first_arrivals(purchase_stream(spark, landing, files_per_trigger))
    return sinks.write_batches(stream, handle, checkpoint, "update", large_state=True)


def read_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """One row per invoice: its first arrival among the rows written.

    Rows arriving in order are written once per invoice; an earlier copy
    that arrives after a later one is written again, and this reader keeps
    the least.
    """
    log = sinks.read_batches(spark, output).repartition("invoice_id")  # so that rows are sorted once only
    first = F.min(F.struct(*_ARRIVAL_ORDER)).alias("_first")
    return log.groupBy("invoice_id").agg(first).select(
        *[F.col(f"_first.{c}").alias(c) if c != "invoice_id" else F.col(c) for c in RAW_PURCHASE_COLUMNS]
    )


# Shoppers without a purchase ---------------------------------------------------


def run_first_purchases(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_trigger: int | None = None
):
    """Note each customer id as its first purchase arrives, so that it leaves the list of inactive shoppers.

    The state has a row per customer id; equal ids are reduced within tasks
    before they reach it.
    """
    nobody = spark.createDataFrame([], "customer_id string, first_arrival timestamp")
    sinks.overwrite_batch(nobody, output, -1)
    raw = purchase_stream(spark, landing, files_per_trigger)
    arrived = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("received_at").alias("first_arrival"))
    return sinks.write_updates(arrived, output, checkpoint, large_state=True)


def read_inactive_shoppers(spark: SparkSession, output: str, shoppers: DataFrame) -> DataFrame:
    """The shopper rows of whom no purchase has arrived so far; everybody before the first one."""
    return inactive_customers(shoppers, sinks.read_batches(spark, output))
