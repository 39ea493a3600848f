"""Cleaned views of the raw tables that several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import norm
from quarry.functions.timecols import utc_date
from quarry.operators.dedup import latest_per_key
from quarry.sources.tables import read_table

FEED_ACTIONS_VALID = ("view", "like")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def valid_feed(feed: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """Feed rows whose action, trimmed and lower-cased, is view or like.

    With ``distinct_rows`` the rows equal in all raw columns count once (the
    filter runs first; copies share their action, so that is the same set).
    ``action`` is replaced by its normalised form.
    """
    rows = feed.where(norm("action").isin(*FEED_ACTIONS_VALID))
    if distinct_rows:
        rows = rows.dropDuplicates()
    return rows.withColumn("action", norm("action"))


def distinct_messages(messages: DataFrame, drop_self: bool = False) -> DataFrame:
    """One row per msg_id (copies are identical), optionally without self-messages."""
    rows = messages.where(F.col("msg_id").isNotNull())
    if drop_self:
        rows = rows.where(F.col("user_id") != F.col("receiver_id"))
    return rows.dropDuplicates(["msg_id"])


def activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, ts, source) of app activity: valid feed rows and sent messages."""
    f = valid_feed(feed, distinct_rows=False).select("user_id", "ts", F.lit("feed").alias("service"))
    m = messages.select("user_id", "ts", F.lit("messenger").alias("service"))
    return f.unionByName(m).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def user_days(act: DataFrame) -> DataFrame:
    return act.select("user_id", utc_date("ts").alias("event_date")).distinct()


def app_user_dim(app_users: DataFrame) -> DataFrame:
    """One row per user_id: the latest signup, ties to the smallest
    country, os, gender, city and source (NULLs last)."""
    rows = app_users.where(F.col("user_id").isNotNull())
    order = [F.col("signup_at").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("country", "os", "gender", "city", "source")]
    w = Window.partitionBy("user_id").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_bookings(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per booking_id the version with the latest updated_at.

    Naming the ``columns`` a report needs keeps the Parquet scan pruned: the
    row travels as one struct through the aggregate, which Catalyst cannot
    prune afterwards.
    """
    rows = bookings.where(F.col("booking_id").isNotNull())
    if columns:
        rows = rows.select("booking_id", "updated_at", *[c for c in columns if c not in ("booking_id", "updated_at")])
    return latest_per_key(rows, ["booking_id"], "updated_at")


def nights(df: DataFrame = None):
    return F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")


def line_revenue():
    """quantity x unit_price x (1 - discount), exact in decimal."""
    return (F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))).cast("decimal(38,4)")


def shop_lines(purchase_lines: DataFrame, distinct_rows: bool = True) -> DataFrame:
    """Order lines without canceled ones; exact repeats once when asked."""
    rows = purchase_lines.where(F.col("status") != "canceled")
    if distinct_rows:
        rows = rows.dropDuplicates()
    return rows
