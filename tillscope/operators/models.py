"""Models over shoppers and their purchases: spend segments and loyalty scores.

Both work on one feature row per distinct shopper id, built from the
shopper's exact-id purchases by partial aggregation (the hot customer id
shrinks to one row per task before any shuffle).  Training uses Spark ML,
whose estimators run as distributed passes over the feature rows; the
feature table is checkpointed first, so every pass reads it from the
checkpoint folder instead of recomputing the aggregation, and a lost
executor costs only its own partitions.  Only model coefficients and
cluster centres - a few numbers each - come back to the driver.
"""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.amounts import decimal_sum, exact_sum
from tillscope.functions.dates import day_first_date
from tillscope.operators.joins import shopper_ids
from tillscope.operators.ordering import number_within_customer

#: Rows that one task sums or joins: purchases, or shoppers.
ROWS_PER_TASK = 250_000
#: Parts into which a customer's undated purchases are spread.
UNDATED_PARTS = 64

SEGMENTS = 4
SEGMENT_SEED = 7

LOYALTY_FOLDS = 4
LOYALTY_SEED = 11
#: Width of the hashed profile fields, whatever texts they hold.
CATEGORY_BINS = 256


def _reliable(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back from it."""
    return df.checkpoint(eager=True)


def _tasks(rows: DataFrame) -> int:
    """So many tasks that each has about ``ROWS_PER_TASK`` of ``rows`` at most."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def buyer_totals(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per distinct shopper id with purchases: count, exact spend, largest total,
    purchases over 1000, distinct sale dates and the sale-date span in days.

    Purchases are conformed; each counts once however often its id repeats
    among the shoppers.  They are summed per customer and day first, on tasks
    of at most about ``ROWS_PER_TASK`` rows, so a task's memory does not grow with the
    table.  The undated purchases of a frequent customer are spread as well.
    """
    rows = purchases.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "total", day_first_date("date").alias("_d")
    )
    spread = F.when(F.col("_d").isNull(), F.pmod(F.xxhash64("total"), F.lit(UNDATED_PARTS))).otherwise(F.lit(0))
    day = ["customer_id", "_d", "_part"]
    tasks = _tasks(purchases)
    daily = (
        rows.withColumn("_part", spread)
        .repartition(tasks, *day)
        .groupBy(*day)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            decimal_sum("total").alias("_spend"),
            F.max("total").alias("_max"),
            F.count(F.when(F.col("total") > 1000, 1)).alias("_over"),
        )
    )
    per_id = daily.repartition(tasks, "customer_id").groupBy("customer_id").agg(
        F.sum("_n").alias("n_purchases"),
        exact_sum("_spend").alias("total_spend"),
        F.max("_max").alias("max_total"),
        F.sum("_over").alias("n_over_1000"),
        F.count("_d").alias("n_dates"),
        F.datediff(F.max("_d"), F.min("_d")).alias("date_span"),
    )
    ids = shopper_ids(shoppers)
    return per_id.join(ids, per_id["customer_id"] == ids["person_id"], "left_semi").withColumnRenamed(
        "customer_id", "person_id"
    )


# Segments -------------------------------------------------------------------------


def _standardised(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each of ``cols`` shifted to mean 0 and scaled to standard deviation 1."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    row = stats.first()
    out = []
    for c in cols:
        spread = row[f"s_{c}"] or 1.0
        out.append(((F.col(c) - F.lit(row[f"m_{c}"] or 0.0)) / F.lit(spread)).alias(c))
    return df.select("person_id", *out)


def _squared_distance(point: list[Column], centre: tuple) -> Column:
    return sum((p - F.lit(float(c))) * (p - F.lit(float(c))) for p, c in zip(point, centre))


def _nearest(point: list[Column], centres: list[tuple]) -> Column:
    """The number of the nearest centre; the first of those equally near.

    Distances that differ only by rounding count as equal, so that summing in
    another order cannot move a point.
    """
    dists = [_squared_distance(point, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    choice = F.lit(None).cast("int")
    for number, dist in reversed(list(enumerate(dists))):
        choice = F.when(dist <= best + F.lit(1e-12), F.lit(number)).otherwise(choice)
    return choice


def stable_kmeans(points: DataFrame, cols: list[str], k: int = SEGMENTS, seed: int = SEGMENT_SEED) -> DataFrame:
    """``person_id`` and ``segment`` of a k-means partition that no Lloyd step changes.

    Spark ML's k-means (k-means|| start) gives the first centres.  Each Lloyd
    round is one aggregation over the points: it assigns them to the nearest
    centre, counts those that the round before had elsewhere and averages the
    new members.  Only the centres pass from round to round.  The rounds end
    when no point moves, which happens for any data: every move brings points
    closer to their centres, and there are finitely many partitions.  A segment
    left empty while other points are spread out restarts from the point
    farthest from its centre.
    """
    assembled = VectorAssembler(inputCols=cols, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="segment", maxIter=50, tol=0.0).fit(assembled)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    wanted = points.select(*cols).distinct().limit(k).count()
    point = [F.col(c) for c in cols]
    before = F.lit(-1)
    while True:
        segment = _nearest(point, centres)
        moved = F.count_if(segment != before).alias("moved")
        rows = points.groupBy(segment.alias("segment")).agg(*[F.avg(c).alias(c) for c in cols], moved).collect()
        if len(rows) >= wanted and not any(r["moved"] for r in rows):
            return points.select("person_id", segment.alias("segment"))
        before = segment
        means = {r["segment"]: tuple(r[c] for c in cols) for r in rows}
        if len(means) < wanted:
            own = F.least(*[_squared_distance(point, c) for c in means.values()], F.lit(float("inf")))
            far = points.orderBy(own.desc(), "person_id").first()
            means[min(set(range(k)) - set(means))] = tuple(far[c] for c in cols)
        if sorted(means) != list(range(len(means))):
            before = F.lit(-1)  # closing a gap changes the segments' numbers
        centres = [means[number] for number in sorted(means)]


def customer_segments(shoppers: DataFrame, purchases: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Buying shoppers in ``k`` segments of purchase frequency and spend.

    Features are ``ln(1 + purchases)`` and ``ln(1 + max(spend, 0))``, each
    standardised over the buying shoppers; segments form a stable k-means
    partition of them (see :func:`stable_kmeans`).  Segment numbers carry
    no order.
    """
    totals = buyer_totals(shoppers, purchases)
    features = totals.select(
        "person_id",
        F.log1p(F.col("n_purchases").cast("double")).alias("frequency"),
        F.log1p(F.greatest(F.col("total_spend"), F.lit(0.0))).alias("spend"),
    )
    cols = ["frequency", "spend"]
    scaled = _reliable(_standardised(features, cols))
    return stable_kmeans(scaled, cols, k)


def customer_segments_profile(segments: DataFrame, totals: DataFrame) -> DataFrame:
    """Size, mean purchase count and mean spend of each segment, and its centre.

    ``segments`` is the result of :func:`customer_segments`, ``totals`` that of
    :func:`buyer_totals`.  The centre is the mean of the two features that the
    segments were formed on, before they were standardised.
    """
    count, spend = F.col("n_purchases").cast("double"), F.col("total_spend")
    return totals.join(segments, "person_id").groupBy("segment").agg(
        F.count("*").alias("n_customers"),
        F.avg(count).alias("mean_purchases"),
        F.avg(spend).alias("mean_spend"),
        F.avg(F.log1p(count)).alias("centre_purchases"),
        F.avg(F.log1p(F.greatest(spend, F.lit(0.0)))).alias("centre_spend"),
    )


# Loyalty --------------------------------------------------------------------------


def loyalty_labels(shoppers: DataFrame) -> DataFrame:
    """``person_id`` and ``label`` (1.0 or 0.0) where every row of the id holds the same flag."""
    per_id = shoppers.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("loyal_customer").alias("_flags"),
        F.min(F.col("loyal_customer").cast("int")).alias("_lo"),
        F.max(F.col("loyal_customer").cast("int")).alias("_hi"),
    )
    agree = (F.col("_rows") == F.col("_flags")) & (F.col("_lo") == F.col("_hi"))
    return per_id.where(agree).select("person_id", F.col("_hi").cast("double").alias("label"))


def _norm_text(c: str) -> Column:
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown"))


def loyalty_features(raw_shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per distinct shopper id: purchase behaviour and profile, no label.

    Ids without purchases get zero counts.  Profile text is trimmed and
    lowercased; a missing or impossible age counts as unknown (0).
    """
    # The joins below keep this number of tasks.
    profile = raw_shoppers.repartition(_tasks(raw_shoppers), "person_id").groupBy("person_id").agg(
        F.max(F.when(F.col("age").between(1, 110), F.col("age"))).alias("age"),
        F.min(_norm_text("state")).alias("state"),
        F.min(_norm_text("account_type")).alias("account_type"),
        F.min(_norm_text("gender")).alias("gender"),
    )
    totals = buyer_totals(raw_shoppers, purchases)
    joined = profile.join(totals, "person_id", "left")
    zero = F.lit(0.0)
    return joined.select(
        "person_id",
        F.log1p(F.coalesce(F.col("n_purchases").cast("double"), zero)).alias("log_purchases"),
        F.log1p(F.greatest(F.coalesce(F.col("total_spend"), zero), zero)).alias("log_spend"),
        F.log1p(F.greatest(F.coalesce(F.col("max_total"), zero), zero)).alias("log_max_total"),
        F.coalesce(F.col("n_over_1000").cast("double"), zero).alias("n_over_1000"),
        F.log1p(F.coalesce(F.col("n_dates").cast("double"), zero)).alias("log_dates"),
        F.coalesce(F.col("date_span").cast("double"), zero).alias("date_span"),
        F.coalesce(F.col("age").cast("double"), zero).alias("age"),
        "state",
        "account_type",
        "gender",
    )


_NUMERIC = ["log_purchases", "log_spend", "log_max_total", "n_over_1000", "log_dates", "date_span", "age"]
_CATEGORIES = ["state", "account_type", "gender"]


def loyalty_feature_pipeline() -> Pipeline:
    """Scaled numeric features and hashed profile fields as one ``features`` vector.

    It learns only from features (means and spreads), never
    from labels, so it is fitted once on every shopper.
    """
    hashed = FeatureHasher(inputCols=_CATEGORIES, outputCol="_profile", numFeatures=CATEGORY_BINS)
    numeric = VectorAssembler(inputCols=_NUMERIC, outputCol="_num")
    scale = StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["_num_scaled", "_profile"], outputCol="features")
    return Pipeline(stages=[hashed, numeric, scale, features])


def loyalty_model(labelled: DataFrame) -> LogisticRegressionModel:
    """The classifier fitted to labelled shoppers' feature vectors until it settles."""
    turns = 100
    while True:
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=turns, regParam=0.001).fit(labelled)
        if model.summary.totalIterations < turns:
            return model
        turns *= 2


def _scored(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.select("person_id", vector_to_array("probability")[1].alias("loyal_probability"))


def predict_loyalty(raw_shoppers: DataFrame, purchases: DataFrame, folds: int = LOYALTY_FOLDS) -> DataFrame:
    """Probability that each distinct shopper id is loyal.

    ``raw_shoppers`` keep missing loyalty flags as null (they are unknown,
    not false); ``purchases`` are conformed.
    Labelled ids are split into ``folds`` parts by a hash of the id; each
    part is scored by a model trained on the other parts, so no labelled id
    is scored by a model that saw its label.  Unlabelled ids are scored by
    a model trained on all labelled ids.
    """
    features = loyalty_features(raw_shoppers, purchases)
    labels = loyalty_labels(raw_shoppers)
    rows = features.join(labels, "person_id", "left").withColumn(
        "_fold", F.pmod(F.xxhash64("person_id"), F.lit(folds)).cast("int")
    )
    # Stored once, then read by every fit.
    rows = _reliable(rows)
    data = loyalty_feature_pipeline().fit(rows).transform(rows).select("person_id", "label", "_fold", "features")
    labelled = data.where(F.col("label").isNotNull())
    parts = []
    for fold in range(folds):
        model = loyalty_model(labelled.where(F.col("_fold") != fold))
        parts.append(_scored(model, labelled.where(F.col("_fold") == fold)))
    everyone = loyalty_model(labelled)
    parts.append(_scored(everyone, data.where(F.col("label").isNull())))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loyalty_calibration(raw_shoppers: DataFrame, scored: DataFrame, groups: int = 10) -> DataFrame:
    """Predicted against observed loyalty over equal groups of rising probability.

    ``scored`` is the result of :func:`predict_loyalty`.  Labelled ids are
    ordered by probability, then id, and cut into ``groups`` whose sizes differ
    by one at most, larger ones first.  The order is spread over all tasks.
    """
    labels = loyalty_labels(raw_shoppers).where(F.col("label").isNotNull())
    rows = scored.join(labels, "person_id").withColumn("customer_id", F.lit("all"))
    ordered = number_within_customer(rows, order=("loyal_probability", "person_id")).select("seq", "loyal_probability", "label")
    size, larger = divmod(ordered.count(), groups)
    in_larger = F.col("seq") <= larger * (size + 1)
    decile = F.when(in_larger, F.ceil(F.col("seq") / (size + 1)))
    if size:
        decile = decile.otherwise(larger + F.ceil((F.col("seq") - larger * (size + 1)) / size))
    return ordered.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("n_customers"),
        F.avg("loyal_probability").alias("mean_predicted"),
        F.avg("label").alias("observed_rate"),
    )
