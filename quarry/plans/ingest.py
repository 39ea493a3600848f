"""Ingest jobs: raw logs to clean, typed, de-duplicated tables.

Each job reads with the declared schema (a type mismatch fails the scan),
sends invalid rows to a quarantine table with their raw values and a reason,
and writes the clean rows.  Re-running over the same input replaces the
output, it never duplicates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import norm
from quarry.functions.timecols import month_start, utc_date
from quarry.plans.inputs import FEED_ACTIONS_VALID, app_user_dim, line_revenue
from quarry.sources.sinks import output_dir, write_table
from quarry.sources.tables import read_table


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's name, NULL when every check passes."""
    out = None
    for bad, name in checks:
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    return out


def _split(df: DataFrame, checks) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", _reason(checks))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _publish(clean: DataFrame, bad: DataFrame, base: str, partition_by: str | None, columns: list[str]) -> DataFrame:
    write_table(bad, f"{base}/quarantine")
    return write_table(clean, f"{base}/clean", partition_by).select(*columns)


FEED_COLUMNS = ["user_id", "post_id", "action", "ts", "received_at", "os", "app_version", "event_date"]


def clean_feed_actions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    null_key = F.col("user_id").isNull() | F.col("post_id").isNull() | F.col("ts").isNull()
    bad_action = ~F.coalesce(norm("action").isin(*FEED_ACTIONS_VALID), F.lit(False))
    good, bad = _split(raw, [(null_key, "null_key"), (bad_action, "bad_action")])
    clean = good.withColumn("action", norm("action")).dropDuplicates().withColumn("event_date", utc_date("ts"))
    return clean.select(*FEED_COLUMNS), bad


def feed_actions_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = read_table(spark, data_dir, "feed_actions")
    clean, bad = clean_feed_actions(raw)
    base = out_dir or output_dir(spark, "feed_actions_ingest", data_dir)
    return _publish(clean, bad, base, "event_date", FEED_COLUMNS)


MESSAGE_COLUMNS = ["msg_id", "user_id", "receiver_id", "ts", "received_at", "os", "chars", "is_self", "event_date"]


def clean_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    null_key = (F.col("msg_id").isNull() | F.col("user_id").isNull() | F.col("receiver_id").isNull()
                | F.col("ts").isNull())
    good, bad = _split(raw, [(null_key, "null_key")])
    clean = (good.dropDuplicates(["msg_id"])
             .withColumn("is_self", F.col("user_id") == F.col("receiver_id"))
             .withColumn("event_date", utc_date("ts")))
    return clean.select(*MESSAGE_COLUMNS), bad


def messages_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    clean, bad = clean_messages(read_table(spark, data_dir, "messages"))
    base = out_dir or output_dir(spark, "messages_ingest", data_dir)
    return _publish(clean, bad, base, "event_date", MESSAGE_COLUMNS)


USER_COLUMNS = ["user_id", "signup_at", "gender", "age", "age_valid", "country", "city", "os", "source", "exp_group"]


def app_users_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = read_table(spark, data_dir, "app_users")
    good, bad = _split(raw, [(F.col("user_id").isNull(), "null_key")])
    valid_age = F.coalesce(F.col("age").between(1, 100), F.lit(False))
    users = (app_user_dim(good)
             .withColumn("age_valid", valid_age)
             .withColumn("age", F.when(valid_age, F.col("age")))
             .withColumn("country", norm("country")).withColumn("os", norm("os")))
    base = out_dir or output_dir(spark, "app_users_ingest", data_dir)
    return _publish(users.select(*USER_COLUMNS), bad, base, None, USER_COLUMNS)


LINE_COLUMNS = ["order_id", "line_no", "customer_id", "ordered_at", "status", "product_id", "brand", "quantity",
                "unit_price", "discount", "promised_on", "delivered_at", "line_revenue", "order_month"]
STATUSES = ("delivered", "shipped", "canceled", "returned")


def clean_purchase_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    checks = [
        (F.col("order_id").isNull() | F.col("line_no").isNull() | F.col("product_id").isNull()
         | F.col("ordered_at").isNull() | F.col("status").isNull(), "null_key"),
        (~F.col("status").isin(*STATUSES), "bad_status"),
        (~F.coalesce(F.col("quantity") >= 1, F.lit(False)), "bad_quantity"),
        (~F.coalesce(F.col("unit_price") >= 0, F.lit(False)), "bad_price"),
        (~F.coalesce(F.col("discount").between(0, 1), F.lit(False)), "bad_discount"),
    ]
    good, bad = _split(raw, checks)
    clean = (good.dropDuplicates(["order_id", "line_no"])
             .withColumn("line_revenue", line_revenue())
             .withColumn("order_month", month_start(utc_date("ordered_at"))))
    return clean.select(*LINE_COLUMNS), bad


def purchase_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    clean, bad = clean_purchase_lines(read_table(spark, data_dir, "purchase_lines"))
    base = out_dir or output_dir(spark, "purchase_lines_ingest", data_dir)
    return _publish(clean, bad, base, "order_month", LINE_COLUMNS)
