"""News-feed reports: daily engagement, changes, sessions, posts, cohorts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import safe_div
from quarry.functions.text import norm, or_unknown
from quarry.functions.timecols import seconds_between, utc_date, week_start
from quarry.operators.breaks import segments
from quarry.operators.sessions import sessions
from quarry.operators.summaries import top_k
from quarry.plans.inputs import app_user_dim, load, valid_feed
from quarry.session import materialize
from quarry.sources.sinks import output_dir, write_table

DAILY_REPORT_COLUMNS = ["event_date", "users", "views", "likes", "ctr"]


def _is(action: str):
    return F.col("action") == F.lit(action)


def daily_engagement(rows: DataFrame) -> DataFrame:
    """users, views, likes and ctr per UTC day of valid, distinct feed rows."""
    return (rows.groupBy(utc_date("ts").alias("event_date"))
            .agg(F.countDistinct("user_id").alias("users"),
                 F.count_if(_is("view")).alias("views"),
                 F.count_if(_is("like")).alias("likes"))
            .withColumn("ctr", safe_div("likes", "views")))


def feed_daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily feed report written as a table partitioned by event_date.

    A re-run replaces the table; it is returned as written.
    """
    daily = daily_engagement(valid_feed(load(spark, data_dir, "feed_actions")))
    path = out_dir or output_dir(spark, "feed_daily_report", data_dir)
    return write_table(daily.select(*DAILY_REPORT_COLUMNS), path, "event_date")


def period_change(daily: DataFrame, metrics: list[str], lags=(1, 7)) -> DataFrame:
    """Change of each metric against the same metric 1 and 7 calendar days
    earlier; a missing day gives NULL, never the previous present day."""
    stack = ", ".join(f"'{m}', cast({m} as bigint)" for m in metrics)
    long = daily.selectExpr("event_date", f"stack({len(metrics)}, {stack}) as (metric, value)")
    out = long
    for lag in lags:
        prev = long.select(F.date_add("event_date", lag).alias("event_date"), "metric",
                           F.col("value").alias(f"prev_{lag}"))
        out = out.join(prev, ["event_date", "metric"], "left")
    cols = [F.col("event_date"), F.col("metric"), F.col("value")] + [F.col(f"prev_{lag}") for lag in lags]
    for lag in lags:
        p = F.col(f"prev_{lag}")
        cols += [(F.col("value") - p).alias(f"abs_change_{lag}"),
                 safe_div(F.col("value") - p, p).alias(f"rel_change_{lag}")]
    return out.select(*cols)


def feed_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_engagement(valid_feed(load(spark, data_dir, "feed_actions")))
    return period_change(daily, ["users", "views", "likes"]).select(
        "event_date", "metric", "value", "prev_1", "prev_7", "abs_change_1", "rel_change_1",
        "abs_change_7", "rel_change_7")


def feed_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of feed activity split by gaps strictly longer than 30 minutes."""
    rows = valid_feed(load(spark, data_dir, "feed_actions")).select("user_id", "ts", "action")
    counts = {"actions": F.lit(1), "views": _is("view").cast("int"), "likes": _is("like").cast("int")}
    return (sessions(rows, counts, gap_seconds=gap_seconds)
            .withColumn("duration_seconds", seconds_between("session_end", "session_start"))
            .select("user_id", "session_start", "session_end", "actions", "views", "likes",
                    "duration_seconds"))


def post_engagement(rows: DataFrame) -> DataFrame:
    """Per post: views, likes, reach (distinct viewers) of valid distinct rows."""
    return (rows.groupBy("post_id")
            .agg(F.count_if(_is("view")).alias("views"), F.count_if(_is("like")).alias("likes"),
                 F.countDistinct(F.when(_is("view"), F.col("user_id"))).alias("reach")))


def top_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k posts with most views (ties to the lower post_id)."""
    per_post = post_engagement(valid_feed(load(spark, data_dir, "feed_actions")))
    top = top_k(per_post, [F.col("views").desc(), F.col("post_id").asc()], k)
    return top.select("rank", "post_id", "views", "likes", "reach", safe_div("likes", "views").alias("ctr"))


def _user_post(spark, data_dir) -> DataFrame:
    """Valid distinct feed rows, reduced to (post, user) grain before any join, so a viral post is spread by user."""
    rows = valid_feed(load(spark, data_dir, "feed_actions"))
    return (rows.groupBy("post_id", "user_id")
            .agg(F.count_if(_is("view")).alias("views"), F.count_if(_is("like")).alias("likes")))


def _engagement_by(spark, data_dir, key: str) -> DataFrame:
    # Post ids are unique; a grouping here would keep a viral post's viewers in one task of the join.
    posts = load(spark, data_dir, "posts").where(F.col("post_id").isNotNull())
    up = _user_post(spark, data_dir).join(posts.select("post_id", key), "post_id")
    eng = (up.groupBy(key)
           .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                F.countDistinct(F.when(F.col("views") > 0, F.col("user_id"))).alias("reach"),
                F.countDistinct("post_id").alias("active_posts")))
    counts = posts.groupBy(key).agg(F.count(F.lit(1)).alias("posts"))
    joined = counts.join(eng.withColumnRenamed(key, "_k"), counts[key].eqNullSafe(F.col("_k")), "left")
    return joined.select(
        key, "posts", F.coalesce("active_posts", F.lit(0)).alias("active_posts"),
        F.coalesce("views", F.lit(0)).alias("views"), F.coalesce("likes", F.lit(0)).alias("likes"),
        F.coalesce("reach", F.lit(0)).alias("reach"), safe_div("likes", "views").alias("ctr"))


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _engagement_by(spark, data_dir, "topic").select("topic", "posts", "views", "likes", "reach", "ctr")


def author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _engagement_by(spark, data_dir, "author_id").select(
        "author_id", "posts", "active_posts", "views", "likes", "reach", "ctr")


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cube over (country, os, gender) of users and actions."""
    per_user = (valid_feed(load(spark, data_dir, "feed_actions"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("actions")))
    dim = app_user_dim(load(spark, data_dir, "app_users")).select(
        "user_id", norm("country").alias("country"), norm("os").alias("os"), "gender")
    joined = per_user.join(dim, "user_id", "left")
    return (joined.cube("country", "os", "gender")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("users"),
                 F.sum("actions").alias("actions"))
            .withColumn("actions_per_user", safe_div("actions", "users"))
            .select("country", "os", "gender", "grouping_id", "users", "actions", "actions_per_user"))


def _user_weeks(spark, data_dir) -> DataFrame:
    rows = valid_feed(load(spark, data_dir, "feed_actions"), distinct_rows=False)
    return rows.select("user_id", week_start(utc_date("ts")).alias("week")).distinct()


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-week cohort active n weeks later."""
    uw = _user_weeks(spark, data_dir)
    w = Window.partitionBy("user_id")
    tagged = uw.withColumn("cohort_week", F.min("week").over(w)).withColumn(
        "week_n", (F.datediff("week", "cohort_week") / 7).cast("int"))
    cells = tagged.groupBy("cohort_week", "week_n").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cells.where("week_n = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return (cells.join(sizes, "cohort_week")
            .select("cohort_week", "week_n", "cohort_users", "active_users",
                    safe_div("active_users", "cohort_users").alias("retention")))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily retention by first active day and acquisition source."""
    rows = valid_feed(load(spark, data_dir, "feed_actions"), distinct_rows=False)
    ud = rows.select("user_id", utc_date("ts").alias("day")).distinct()
    w = Window.partitionBy("user_id")
    tagged = ud.withColumn("start_date", F.min("day").over(w))
    dim = app_user_dim(load(spark, data_dir, "app_users")).select("user_id", norm("source").alias("src"))
    tagged = (tagged.join(dim, "user_id", "left")
              .withColumn("source", or_unknown(F.col("src")))
              .withColumn("day_n", F.datediff("day", "start_date").cast("int")))
    cells = tagged.groupBy("source", "start_date", "day_n").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cells.where("day_n = 0").select("source", "start_date", F.col("active_users").alias("cohort_users"))
    return (cells.join(sizes, ["source", "start_date"])
            .select("source", "start_date", "day_n", "cohort_users", "active_users",
                    safe_div("active_users", "cohort_users").alias("retention")))


def audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and lost feed users per Monday week."""
    uw = _user_weeks(spark, data_dir)
    w = Window.partitionBy("user_id").orderBy("week")
    tagged = uw.withColumn("prev", F.lag("week").over(w)).withColumn("next", F.lead("week").over(w))
    in_week = tagged.groupBy("week").agg(
        F.count_if(F.col("prev").isNull()).alias("new_users"),
        F.count_if(F.datediff("week", "prev") == 7).alias("retained_users"),
        F.count_if(F.datediff("week", "prev") > 7).alias("returned_users"))
    lost = (tagged.where(F.col("next").isNull() | (F.datediff("next", "week") > 7))
            .groupBy(F.date_add("week", 7).alias("week")).agg(F.count(F.lit(1)).alias("lost_users")))
    bounds = uw.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    weeks = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week"))
    out = weeks.join(in_week, "week", "left").join(lost, "week", "left")
    return out.select(F.col("week").alias("week_start"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("new_users", "retained_users", "returned_users", "lost_users")])


def heavy_hitter_posts(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Posts holding at least ``threshold`` of all valid views.

    Counts per post are combined map-side before the shuffle, so the viral
    post costs one partial count per task; they are exact, which is within
    any error bound.
    """
    views = valid_feed(load(spark, data_dir, "feed_actions")).where(_is("view"))
    per_post = views.groupBy("post_id").agg(F.count(F.lit(1)).alias("approx_views"))
    total = views.agg(F.count(F.lit(1))).scalar()
    return (per_post.withColumn("approx_share", F.col("approx_views") / total)
            .where(F.col("approx_share") >= threshold)
            .select("post_id", "approx_views", "approx_share"))


def approx_post_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per post."""
    views = valid_feed(load(spark, data_dir, "feed_actions"), distinct_rows=False).where(_is("view"))
    return views.groupBy("post_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx_reach"))


def app_version_health(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per app version and UTC day of ts: raw rows, the share of malformed
    actions, of exact repeats and of rows the log received late, with valid
    actions and users, to spot a bad client release."""
    raw = load(spark, data_dir, "feed_actions")
    valid = norm("action").isin("view", "like")
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_seconds * 1_000_000)
    out = copies.groupBy("app_version", utc_date("ts").alias("event_date")).agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.when(~F.coalesce(valid, F.lit(False)), F.col("_copies"))).alias("_bad"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.sum(F.when(late, F.col("_copies"))).alias("_late"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("valid_actions"),
        F.countDistinct(F.when(valid, F.col("user_id"))).alias("users"))
    return out.select(
        "app_version", "event_date", "rows", "valid_actions", "users",
        safe_div(F.coalesce("_bad", F.lit(0)), "rows").alias("malformed_share"),
        safe_div("_repeats", "rows").alias("repeat_share"),
        safe_div(F.coalesce("_late", F.lit(0)), "rows").alias("late_share"))


def _describe_segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("event_date")
    values, days = series["value"].to_numpy(), series["event_date"].to_numpy()
    rows = []
    for first, end in segments(values):
        part = values[first:end]
        slope = np.polyfit(np.arange(len(part)), part, 1)[0] if len(part) > 1 else 0.0
        rows.append((series["os"].iloc[0], series["metric"].iloc[0], days[first], days[end - 1], part.mean(), slope))
    return pd.DataFrame(rows, columns=["os", "metric", "start_date", "end_date", "mean_value", "daily_change"])


def feed_metric_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of days over which users, views, likes and ctr of each operating system keep one level and trend.

    Spark counts the days; what is cut into spans is a series of one number a day.
    """
    daily = materialize(valid_feed(load(spark, data_dir, "feed_actions")).groupBy("os", utc_date("ts").alias("event_date")).agg(
        F.countDistinct("user_id").alias("users"), F.count_if(_is("view")).alias("views"), F.count_if(_is("like")).alias("likes")))
    bounds = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    calendar = F.sequence(bounds.select("first").scalar(), bounds.select("last").scalar())
    grid = daily.select("os").distinct().select("os", F.explode(calendar).alias("event_date")).join(daily, ["os", "event_date"], "left").fillna(0)
    wide = grid.withColumn("ctr", F.coalesce(safe_div("likes", "views"), F.lit(0.0)))
    series = wide.unpivot(["os", "event_date"], [F.col(m).cast("double").alias(m) for m in ("users", "views", "likes", "ctr")], "metric", "value")
    return series.groupBy("os", "metric").applyInPandas(
        _describe_segments, "os string, metric string, start_date date, end_date date, mean_value double, daily_change double")
