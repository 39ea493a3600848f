"""Forecasts of app activity and of what shoppers will spend.

Each forecast uses only what was known at its cutoff, so a past cutoff gives
the forecast as it would have been made then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timecols import floor_instant, seconds_between
from quarry.plans.inputs import activity, line_revenue, load, shop_lines
from quarry.session import materialize

WEEK_HOURS = 168


def _instant(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def seasonal_forecast(hourly: DataFrame, cutoff: dt.datetime, weeks: int = 6) -> DataFrame:
    """(hour, forecast) for the week from ``cutoff`` on, learned from (hour, value) before it.

    The level is the trend line through the totals of the last ``weeks`` weeks.
    It is shared out by the usual share of each day of the week, times that of
    each hour of the day.  Weeks without any value are left out; without all,
    the forecast is 0.
    """
    start = F.lit(cutoff)
    back = (F.unix_micros(start) - F.unix_micros("hour")) / 3_600_000_000
    # From here on there is at most one row for each hour of these weeks.
    cells = hourly.select((-F.ceil(back / WEEK_HOURS)).alias("week"), (F.lit(weeks * WEEK_HOURS) - back).cast("int").alias("at"), "value").where(
        F.col("week").between(-weeks, -1)).select("week", (F.floor(F.col("at") / 24) % 7).alias("day"), (F.col("at") % 24).alias("clock"), "value")
    totals = cells.groupBy("week").agg(F.sum("value").alias("total")).where("total > 0")
    level = totals.agg(F.coalesce(F.regr_intercept("total", "week"), F.avg("total")).alias("level"), F.count("*").alias("n"))
    share = cells.join(totals, "week").withColumn("share", F.col("value") / F.col("total"))
    days = share.groupBy("day").agg(F.sum("share").alias("day_share"))
    clocks = share.groupBy("clock").agg(F.sum("share").alias("clock_share"))
    grid = hourly.sparkSession.range(WEEK_HOURS).select((start + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour"),
                                                        F.floor(F.col("id") / 24).alias("day"), (F.col("id") % 24).cast("int").alias("clock"))
    known_weeks = level.select("n").scalar()
    value = F.greatest(level.select("level").scalar(), F.lit(0.0)) * F.col("day_share") / known_weeks * F.col("clock_share") / known_weeks
    return grid.join(days, "day", "left").join(clocks, "clock", "left").select("hour", F.coalesce(value, F.lit(0.0)).alias("forecast"))


def active_users_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2026-04-24", weeks: int = 6) -> DataFrame:
    """Expected active users of the app for each hour of the week from ``cutoff`` on."""
    start = _instant(cutoff)
    # The range reaches both scans.
    recent = (F.col("ts") < F.lit(start)) & (F.col("ts") >= F.lit(start - dt.timedelta(weeks=weeks)))
    users = activity(load(spark, data_dir, "feed_actions").where(recent), load(spark, data_dir, "messages").where(recent))
    hourly = users.select(floor_instant("ts", 3600).alias("hour"), "user_id").distinct().groupBy("hour").agg(F.count("*").alias("value"))
    return seasonal_forecast(hourly, start, weeks)


def _purchase_history(shoppers: DataFrame, lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per shopper registered before ``cutoff``: days observed, orders and revenue by then."""
    end = F.lit(cutoff)
    known = shoppers.where(F.col("customer_id").isNotNull() & (F.col("registered_at") < end)).groupBy("customer_id").agg(
        F.min("registered_at").alias("since"))
    bought = lines.where(F.col("ordered_at") < end).groupBy("customer_id").agg(
        F.min("ordered_at").alias("first"), F.countDistinct("order_id").alias("orders"), F.sum("revenue").cast("double").alias("revenue"))
    # Some order before they register.
    days = seconds_between(end, F.least("since", "first")) / 86_400
    return known.join(bought, "customer_id", "left").select("customer_id", days.alias("days"), F.coalesce("orders", F.lit(0)).alias("orders"),
                                                            F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def expected_spend(history: DataFrame, horizon_days: int, spend_weight: float = 3.0) -> DataFrame:
    """(customer_id, expected) from (customer_id, days, orders, revenue).

    Each customer orders at a steady rate of their own.  The rates follow a
    gamma distribution, fitted by moments, so a customer's expected rate lies
    between their own and the common one, nearer to their own the longer they
    are known.  Spend per order is drawn to the common mean in the same way,
    which counts as ``spend_weight`` orders.
    """
    n, t = F.col("orders"), F.col("days")
    sums = history.agg(F.sum(n).alias("n"), F.sum(t).alias("t"), F.sum(n * n).alias("nn"), F.sum(n * t).alias("nt"), F.sum(t * t).alias("tt"),
                       F.sum("revenue").alias("revenue")).first()
    if not sums.n:
        return history.select("customer_id", F.lit(0.0).alias("expected"))
    rate = sums.n / sums.t
    # Orders vary more than at one common rate by the spread of the rates.
    excess = sums.nn - 2 * rate * sums.nt + rate**2 * sums.tt - sums.n
    shape = min(max(rate**2 * sums.tt / excess, 0.05), 100.0) if excess > 0 else 100.0
    orders = (n + shape) / (t + shape / rate) * horizon_days
    spend = (F.col("revenue") + spend_weight * sums.revenue / sums.n) / (n + spend_weight)
    return history.select("customer_id", (orders * F.greatest(spend, F.lit(0.0))).alias("expected"))


def customer_value_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-31", horizon_days: int = 90) -> DataFrame:
    """Expected revenue of every registered shopper in the ``horizon_days`` from ``cutoff`` on.

    The same forecast, made one horizon earlier, is compared with what was then
    really bought; that ratio, between a half and two, carries the shop's growth
    into the forecast.
    """
    end = _instant(cutoff)
    before = end - dt.timedelta(days=horizon_days)
    shoppers = load(spark, data_dir, "shoppers")
    lines = shop_lines(load(spark, data_dir, "purchase_lines").where((F.col("ordered_at") < F.lit(end)) & F.col("customer_id").isNotNull()))
    lines = materialize(lines.select("customer_id", "order_id", "ordered_at", line_revenue().alias("revenue")))
    then = expected_spend(_purchase_history(shoppers, lines, before), horizon_days)
    real = lines.where(F.col("ordered_at") >= F.lit(before)).groupBy("customer_id").agg(F.sum("revenue").cast("double").alias("real"))
    expected, bought = then.join(real, "customer_id", "left").agg(F.sum("expected"), F.sum("real")).first()
    growth = min(max(bought / expected, 0.5), 2.0) if expected and bought else 1.0
    now = expected_spend(_purchase_history(shoppers, lines, end), horizon_days)
    return now.select("customer_id", (F.col("expected") * growth).alias("expected_revenue"))
