"""A hot key's rows are spread over several tasks when they are joined."""

import re

import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.operators.skew import join_grouped
from quarry.plans.feed import topic_engagement
from tests.tables import ts, write_tables

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def is_split(df):
    df.collect()
    return bool(re.search(r"SortMergeJoin\(skew=true\)", df._jdf.queryExecution().executedPlan().toString()))


def test_join_with_a_grouped_table(spark, small_partitions):
    rows = spark.range(100_000).select(F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id")).alias("k"), F.xxhash64("id").alias("v")).repartition(8)
    counts = rows.groupBy("k").agg(F.count("*").alias("n"))
    joined = join_grouped(rows, counts, "k")
    assert is_split(joined) and joined.where("k = 7 and n >= 75000").count() >= 75_000


def test_viral_post(spark, scratch_dir, small_partitions):
    when = ts("2026-03-01 10:00:00")
    actions = [{"user_id": u * 7919 % 1_000_003, "post_id": 7 if u % 4 else u, "action": "view", "ts": when, "received_at": when, "os": "iOS", "app_version": "1"} for u in range(60_000)]
    posts = [{"post_id": p, "author_id": 1, "created_at": when, "topic": "a" if p == 7 else "b"} for p in [7, *range(0, 60_000, 4)]]
    found = topic_engagement(spark, write_tables(spark, scratch_dir, {"feed_actions": actions, "posts": posts}))
    assert is_split(found) and {(r.topic, r.reach) for r in found.collect()} == {("a", 45_000), ("b", 15_000)}


def test_star_with_one_centre(spark, small_partitions):
    pairs = spark.range(1, 20_000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    assert connected_components(pairs).where("component = 0").count() == 20_000
