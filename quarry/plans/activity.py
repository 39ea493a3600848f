"""App-wide activity across the feed and the messenger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import safe_div
from quarry.functions.text import norm, or_unknown
from quarry.functions.timecols import floor_instant, month_start, utc_date, week_start
from quarry.plans.inputs import activity, app_user_dim, distinct_messages, load, user_days, valid_feed
from quarry.session import materialize
from quarry.sources.sinks import output_dir, write_table


def _activity(spark, data_dir) -> DataFrame:
    return activity(load(spark, data_dir, "feed_actions"), load(spark, data_dir, "messages"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day, Monday week and month."""
    ud = user_days(_activity(spark, data_dir))
    parts = []
    for grain, start in (("day", F.col("event_date")), ("week", week_start("event_date")),
                         ("month", month_start("event_date"))):
        parts.append(ud.groupBy(start.alias("period_start"))
                     .agg(F.countDistinct("user_id").alias("active_users"))
                     .select(F.lit(grain).alias("grain"), "period_start", "active_users"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trailing_distinct(ud: DataFrame, length: int, name: str) -> DataFrame:
    """Distinct users active on any of the ``length`` days ending on each day.

    Without fanning user-days out: a user enters the count on an active day
    that follows their previous one by at least ``length`` days, and leaves
    ``length`` days after an active day not followed by another within
    ``length`` days.  The +1/-1 events are summed per day and accumulated over
    the calendar, a table of one row per day.
    """
    w = Window.partitionBy("user_id").orderBy("event_date")
    tagged = (ud.withColumn("_prev", F.lag("event_date").over(w))
              .withColumn("_next", F.lead("event_date").over(w)))
    enter = tagged.where(F.col("_prev").isNull() | (F.datediff("event_date", "_prev") >= length)) \
        .select(F.col("event_date").alias("day"), F.lit(1).alias("delta"))
    leave = tagged.where(F.col("_next").isNull() | (F.datediff("_next", "event_date") >= length)) \
        .select(F.date_add("event_date", length).alias("day"), F.lit(-1).alias("delta"))
    deltas = enter.unionByName(leave).groupBy("day").agg(F.sum("delta").alias("delta"))
    # One row per calendar day: a bounded table, so an ordered global window is fine.
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(F.col("day").alias("event_date"), F.sum("delta").over(run).cast("bigint").alias(name))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ud = user_days(_activity(spark, data_dir))
    bounds = ud.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    dau = ud.groupBy("event_date").agg(F.count(F.lit(1)).alias("dau"))
    out = days.join(dau, "event_date", "left")
    for length, name in ((7, "wau"), (30, "mau")):
        counts = trailing_distinct(ud, length, name)
        # Days without a +1/-1 event carry the last running value forward.
        out = out.join(counts, "event_date", "left")
        run = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(name, F.last(name, ignorenulls=True).over(run))
    return out.select("event_date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                      F.coalesce("wau", F.lit(0)).cast("bigint").alias("wau"),
                      F.coalesce("mau", F.lit(0)).cast("bigint").alias("mau")) \
        .withColumn("stickiness_7", safe_div("dau", "wau")) \
        .withColumn("stickiness_30", safe_div("dau", "mau"))


def approx_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ daily active users; sketches merge map-side."""
    act = _activity(spark, data_dir)
    return act.groupBy(utc_date("ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


SKETCH_LOG_SIZE = 14
"""A day's summary takes at most 2**14 bytes or so, and is off by 0.8% as a rule."""


def audience_sketches(spark: SparkSession, data_dir: str, days: list | None = None, out_dir: str | None = None) -> DataFrame:
    """Approximate distinct active users of every period, from a stored HyperLogLog sketch per day.

    ``days`` (dates or ISO strings) limits the run to those days; re-running a
    day replaces only that day's sketch.
    """
    act = _activity(spark, data_dir).select("user_id", "ts")
    if days:
        act = on_days(act, days)
    sketches = act.groupBy(utc_date("ts").alias("event_date")).agg(F.hll_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("sketch"))
    path = out_dir or output_dir(spark, "audience_sketches", data_dir)
    return period_audience(write_table(sketches, path, "event_date", keep_other_partitions=bool(days)))


def period_audience(sketches: DataFrame) -> DataFrame:
    """(start_date, end_date, approx_users) for every pair of days with a sketch."""
    starts = sketches.select(F.col("event_date").alias("start_date"))
    spans = sketches.join(starts, F.col("start_date") <= F.col("event_date"))
    # Each period is the one that ends a day earlier, with one more sketch merged in.
    so_far = Window.partitionBy("start_date").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("start_date", F.col("event_date").alias("end_date"),
                        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_users"))


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    act = _activity(spark, data_dir)
    per_user = act.groupBy("user_id", utc_date("ts").alias("event_date")).agg(
        F.bool_or(F.col("service") == "feed").alias("f"), F.bool_or(F.col("service") == "messenger").alias("m"))
    return per_user.groupBy("event_date").agg(
        F.count_if(F.col("f") & ~F.col("m")).alias("feed_only"),
        F.count_if(F.col("m") & ~F.col("f")).alias("messenger_only"),
        F.count_if(F.col("f") & F.col("m")).alias("both"))


def new_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    act = _activity(spark, data_dir)
    first = act.groupBy("user_id").agg(F.min(utc_date("ts")).alias("event_date"))
    dim = app_user_dim(load(spark, data_dir, "app_users")).select("user_id", norm("source").alias("src"))
    return (first.join(dim, "user_id", "left")
            .groupBy("event_date", or_unknown(F.col("src")).alias("source"))
            .agg(F.count(F.lit(1)).alias("new_users")))


SLICE_COLUMNS = ["event_date", "dimension", "dimension_value", "views", "likes", "messages_sent",
                 "messages_received", "users_sent", "users_received"]
_MEASURES = SLICE_COLUMNS[3:]


def _age_band(age):
    return (F.when((age < 1) | (age > 100) | age.isNull(), "unknown")
            .when(age <= 17, "0-17").when(age <= 24, "18-24").when(age <= 34, "25-34")
            .when(age <= 44, "35-44").otherwise("45+"))


def user_day_measures(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user and UTC day: feed views and likes, messages and partners each way."""
    zeros = {m: F.lit(0).cast("bigint") for m in _MEASURES}
    f = (valid_feed(feed).groupBy("user_id", utc_date("ts").alias("event_date"))
         .agg(F.count_if(F.col("action") == "view").alias("views"),
              F.count_if(F.col("action") == "like").alias("likes")))
    msgs = distinct_messages(messages, drop_self=True).withColumn("event_date", utc_date("ts"))
    sent = msgs.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.countDistinct("receiver_id").alias("users_sent"))
    recv = msgs.groupBy(F.col("receiver_id").alias("user_id"), "event_date").agg(
        F.count(F.lit(1)).alias("messages_received"), F.countDistinct("user_id").alias("users_received"))

    def widen(df):
        return df.select("user_id", "event_date",
                         *[(F.col(m) if m in df.columns else zeros[m]).cast("bigint").alias(m) for m in _MEASURES])

    return (widen(f).unionByName(widen(sent)).unionByName(widen(recv))
            .groupBy("user_id", "event_date").agg(*[F.sum(m).alias(m) for m in _MEASURES]))


def on_days(rows: DataFrame, days: list) -> DataFrame:
    """Rows whose ``ts`` falls on one of the UTC ``days`` (dates or ISO strings)."""
    wanted = [F.lit(d).cast("date") for d in days]
    # The plain range reaches the Parquet scan; the day test keeps gaps between the days out.
    at = sorted(dt.datetime.fromisoformat(str(d)).replace(tzinfo=dt.timezone.utc) for d in days)
    return rows.where((F.col("ts") >= F.lit(at[0])) & (F.col("ts") < F.lit(at[-1] + dt.timedelta(days=1))) & utc_date("ts").isin(*wanted))


def daily_slice_etl(spark: SparkSession, data_dir: str, days: list | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Per day totals by gender, age band and OS, appended as day partitions.

    ``days`` (dates or ISO strings) limits the run to those days; re-running a
    day replaces only that day's partition.
    """
    feed, messages = load(spark, data_dir, "feed_actions"), load(spark, data_dir, "messages")
    if days:
        feed, messages = on_days(feed, days), on_days(messages, days)
    measures = user_day_measures(feed, messages)
    dim = app_user_dim(load(spark, data_dir, "app_users")).select(
        "user_id", or_unknown(F.col("gender")).alias("gender"), or_unknown(norm("os")).alias("os"),
        _age_band(F.col("age")).alias("age_band"))
    joined = measures.join(dim, "user_id", "left")
    long = joined.select(
        "event_date", *_MEASURES,
        F.explode(F.array(
            F.struct(F.lit("gender").alias("d"), F.coalesce("gender", F.lit("unknown")).alias("v")),
            F.struct(F.lit("os").alias("d"), F.coalesce("os", F.lit("unknown")).alias("v")),
            F.struct(F.lit("age_band").alias("d"), F.coalesce("age_band", F.lit("unknown")).alias("v")),
        )).alias("dv"))
    slices = (long.groupBy("event_date", F.col("dv.d").alias("dimension"), F.col("dv.v").alias("dimension_value"))
              .agg(*[F.sum(m).cast("bigint").alias(m) for m in _MEASURES])
              .select(*SLICE_COLUMNS))
    path = out_dir or output_dir(spark, "daily_slice_etl", data_dir)
    # A run over all days replaces the table, so days that have left the logs leave it too.
    written = write_table(slices, path, "event_date", keep_other_partitions=bool(days))
    if days:
        written = written.where(F.col("event_date").isin(*[F.lit(d).cast("date") for d in days]))
    return written


ANOMALY_COLUMNS = ["slice_start", "metric", "value", "lower", "upper", "is_alert"]


def metric_anomaly_alerts(spark: SparkSession, data_dir: str, slice_seconds: int = 900,
                          history: int = 5, k: float = 3.0, out_dir: str | None = None) -> DataFrame:
    """Flag 15-minute metrics outside [q25 - 3 IQR, q75 + 3 IQR] of the five
    preceding slices; flagged rows are written to an alert table."""
    feed = valid_feed(load(spark, data_dir, "feed_actions")).withColumn("slice_start", floor_instant("ts", slice_seconds))
    msgs = distinct_messages(load(spark, data_dir, "messages")).withColumn(
        "slice_start", floor_instant("ts", slice_seconds))
    f = feed.groupBy("slice_start").agg(
        F.countDistinct("user_id").alias("users"), F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
    m = msgs.groupBy("slice_start").agg(F.count(F.lit(1)).alias("messages"))
    span = f.select("slice_start").unionByName(m.select("slice_start")).agg(
        F.min("slice_start").alias("lo"), F.max("slice_start").alias("hi"))
    step = F.expr(f"make_dt_interval(0, 0, 0, {slice_seconds})")
    grid = span.select(F.explode(F.sequence("lo", "hi", step)).alias("slice_start"))
    per_slice = grid.join(f, "slice_start", "left").join(m, "slice_start", "left").select(
        "slice_start", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("users", "views", "likes", "messages")])
    per_slice = per_slice.withColumn("ctr", safe_div("likes", "views"))
    long = per_slice.selectExpr(
        "slice_start", "stack(5, 'users', users, 'views', views, 'likes', likes, 'ctr', ctr, "
        "'messages', messages) as (metric, value)")
    # One row per slice and metric: the calendar of slices bounds this table.
    w = Window.partitionBy("metric").orderBy("slice_start").rowsBetween(-history, -1)
    hist = F.array_sort(F.collect_list("value").over(w))
    with_hist = long.withColumn("_h", hist)

    def q(p):
        pos = p * (history - 1)
        lo_i, frac = int(pos), pos - int(pos)
        lo = F.element_at("_h", lo_i + 1)
        hi = F.element_at("_h", min(lo_i + 2, history))
        return lo + (hi - lo) * F.lit(frac)

    full = F.size("_h") == history
    q1, q3 = q(0.25), q(0.75)
    iqr = q3 - q1
    out = with_hist.select(
        "slice_start", "metric", "value",
        F.when(full, q1 - k * iqr).alias("lower"), F.when(full, q3 + k * iqr).alias("upper"))
    out = out.withColumn("is_alert", F.coalesce(
        (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), F.lit(False)))
    out = materialize(out.select(*ANOMALY_COLUMNS))
    path = out_dir or output_dir(spark, "metric_anomaly_alerts", data_dir)
    write_table(out.where("is_alert"), path)
    return out
