"""Learned models with Spark ML: cancellation risk, shopper segments, post
recommendations.  Training and scoring are distributed; nothing is gathered
on the driver but model coefficients."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize

from quarry.functions.timecols import utc_date
from quarry.operators.recommend import recommend_unseen
from quarry.plans.inputs import current_bookings, line_revenue, load, shop_lines, valid_feed

# The outcome and what reveals it (reservation_status, status_date, updated_at) are no features.
CATEGORICAL = ("hotel_id", "meal", "country", "market_segment", "distribution_channel", "reserved_room_type",
               "deposit_type", "customer_type")
NUMERIC = ("lead_time", "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies",
           "previous_cancellations", "special_requests", "adr", "repeated", "has_agent", "arrival_month",
           "booked_dow")


def _booking_features(cur: DataFrame) -> DataFrame:
    out = cur.withColumn("repeated", F.col("is_repeated_guest").cast("double")) \
        .withColumn("has_agent", F.col("agent").isNotNull().cast("double")) \
        .withColumn("arrival_month", F.month("arrival_date").cast("double")) \
        .withColumn("booked_dow", F.weekday("booked_on").cast("double"))
    for c in NUMERIC:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("NA")))
    return out.withColumn("label", F.col("is_canceled").cast("double"))


def cancellation_model(spark: SparkSession, data_dir: str, split_date: str = "2026-01-01") -> DataFrame:
    """Logistic regression on current bookings arriving before ``split_date``;
    returns the predicted cancellation probability of later arrivals."""
    cur = _booking_features(current_bookings(load(spark, data_dir, "hotel_bookings")))
    cut = F.lit(split_date).cast("date")
    train, score = cur.where(F.col("arrival_date") < cut), cur.where(F.col("arrival_date") >= cut)
    stages = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=list(NUMERIC), outputCol="num"),
              StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True),
              VectorAssembler(inputCols=["num_s"] + [f"{c}_oh" for c in CATEGORICAL], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.03, maxIter=200)]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(score).select("booking_id", vector_to_array("probability")[1].alias("p_cancel"))


SEGMENT_FEATURES = ("recency_days", "orders", "revenue", "brands")


def customer_kmeans(spark: SparkSession, data_dir: str, k: int = 5, as_of: str = "2026-04-30",
                    seed: int = 7) -> DataFrame:
    """k-means segments of all registered shoppers, on standardised log recency,
    log orders, log revenue and log distinct brands up to ``as_of``.  Recency counts
    from the last order, or from the registration of those who never ordered."""
    today = F.lit(as_of).cast("date")
    lines = shop_lines(load(spark, data_dir, "purchase_lines")).where(utc_date("ordered_at") <= today)
    shoppers = load(spark, data_dir, "shoppers").where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(utc_date("registered_at")).alias("_since"))
    per = lines.groupBy("customer_id").agg(
        F.max(utc_date("ordered_at")).alias("_last"), F.countDistinct("order_id").alias("orders"),
        F.sum(line_revenue()).cast("double").alias("revenue"), F.countDistinct("brand").alias("brands"))
    per = shoppers.join(per, "customer_id", "left").fillna(0, ["orders", "revenue", "brands"]).withColumn(
        "recency_days", F.greatest(F.coalesce(F.datediff(today, F.coalesce("_last", "_since")), F.lit(0)), F.lit(0)))
    feats = per.select("customer_id", *SEGMENT_FEATURES,
                       *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}") for c in SEGMENT_FEATURES])
    assembled = VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("customer_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def dense_ids(df: DataFrame, column: str) -> DataFrame:
    """(<column>, <column>_no): the distinct ids numbered from 0, part by part, for models that need 32-bit ids."""
    ids = materialize(df.select(column).distinct().withColumn("_part", F.spark_partition_id()))
    # One row per part, so a single ordering of them stays small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    number = F.col("_first") + F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return ids.join(F.broadcast(parts), "_part").select(column, number.cast("int").alias(f"{column}_no"))


def post_recommendations(spark: SparkSession, data_dir: str, k: int = 10, like_weight: float = 4.0,
                         seed: int = 11) -> DataFrame:
    """Top-k unseen posts per user from implicit-feedback ALS.

    Every user gets k unseen posts, or all that are left if those are fewer.
    """
    rows = valid_feed(load(spark, data_dir, "feed_actions"))
    posts = load(spark, data_dir, "posts").select("post_id").where(F.col("post_id").isNotNull()).distinct()
    # Summed per user and post first, so that the rows of a viral post meet the posts one per user.
    inter = (rows.groupBy("user_id", "post_id")
             .agg((F.count_if(F.col("action") == "view") + F.lit(like_weight) * F.count_if(F.col("action") == "like"))
                  .cast("float").alias("strength")).join(posts, "post_id", "left_semi"))
    inter = materialize(inter)
    user_ids, post_ids = materialize(dense_ids(inter, "user_id")), materialize(dense_ids(inter, "post_id"))
    inter = materialize(inter.join(user_ids, "user_id").join(post_ids, "post_id").select(
        F.col("user_id_no").alias("user_id"), F.col("post_id_no").alias("post_id"), "strength"))
    als = ALS(userCol="user_id", itemCol="post_id", ratingCol="strength", implicitPrefs=True, rank=16, maxIter=10,
              regParam=0.05, alpha=1.0, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(inter)
    users = materialize(model.userFactors.select(F.col("id").alias("user"), "features"))
    items = materialize(model.itemFactors.select(F.col("id").alias("item"), "features"))
    out = recommend_unseen(users, items, inter.select(F.col("user_id").alias("user"), F.col("post_id").alias("item")), k).select(
        F.col("user").alias("user_id_no"), F.col("item").alias("post_id_no"), "rank", "score")
    return out.join(user_ids, "user_id_no").join(post_ids, "post_id_no").select("user_id", "rank", "post_id", F.col("score").cast("double"))
