"""Learned models: ids of any size, nobody left out, and segments that hang together."""

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from quarry.plans.models import SEGMENT_FEATURES, customer_kmeans, dense_ids, post_recommendations
from tests.conftest import data_root
from tests.tables import ts, write_tables


def test_dense_ids(spark):
    ids = [i * 2**40 - 7 for i in range(500)]
    got = dense_ids(spark.createDataFrame([(i,) for i in ids * 2], "x long").repartition(7), "x").collect()
    assert sorted(r.x for r in got) == sorted(ids) and sorted(r.x_no for r in got) == list(range(500))


def test_recommendations_for_large_ids(spark, scratch_dir):
    """Two groups of users with a taste each; nobody has seen all posts of theirs."""
    big = 2**40
    posts = [{"post_id": big + p} for p in range(12)]
    seen = [(u, p) for u in range(20) for p in range(12) if p % 2 == u % 2 and (u + p) % 5]
    actions = [{"user_id": big + u, "post_id": big + p, "action": "view", "ts": ts("2026-03-01 10:00:00")} for u, p in seen]
    out = post_recommendations(spark, write_tables(spark, scratch_dir, {"posts": posts, "feed_actions": actions}), k=1).collect()
    assert {r.user_id for r in out} == {big + u for u in range(20)}
    assert not {(r.user_id - big, r.post_id - big) for r in out} & set(seen)
    with_some_left = [r for r in out if any((r.user_id - big + p) % 5 == 0 and p % 2 == r.user_id % 2 for p in range(12))]
    assert sum(r.post_id % 2 == r.user_id % 2 for r in with_some_left) > 0.9 * len(with_some_left)


def test_segments_hold_all_shoppers(spark):
    data = f"{data_root()}/sf0.01"
    out = customer_kmeans(spark, data)
    ids = spark.read.parquet(f"{data}/shoppers.parquet").where("customer_id is not null").select("customer_id").distinct()
    assert out.count() == ids.count() == out.join(ids, "customer_id").count()
    logs = out.select("segment", *(F.log1p(c).alias(c) for c in SEGMENT_FEATURES))
    logs = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw").transform(logs)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(logs).transform(logs)
    assert ClusteringEvaluator(predictionCol="segment").evaluate(scaled) > 0.4
