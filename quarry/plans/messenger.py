"""Messenger reports: daily activity, pairs, reply times, communities, influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import safe_div
from quarry.functions.timecols import utc_date
from quarry.operators.graph import connected_components, core_numbers, pagerank
from quarry.operators.skew import join_grouped
from quarry.plans.inputs import distinct_messages, load


def messenger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = distinct_messages(load(spark, data_dir, "messages"))
    return (msgs.groupBy(utc_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("user_id").alias("senders"),
                 F.countDistinct("receiver_id").alias("receivers"))
            .withColumn("messages_per_sender", safe_div("messages", "senders")))


def _pairs(msgs: DataFrame) -> DataFrame:
    return (msgs.withColumn("user_a", F.least("user_id", "receiver_id"))
            .withColumn("user_b", F.greatest("user_id", "receiver_id")))


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _pairs(distinct_messages(load(spark, data_dir, "messages"), drop_self=True))
    return (msgs.groupBy("user_a", "user_b")
            .agg(F.count_if(F.col("user_id") == F.col("user_a")).alias("a_to_b"),
                 F.count_if(F.col("user_id") == F.col("user_b")).alias("b_to_a"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("mutual", (F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
            .select("user_a", "user_b", "a_to_b", "b_to_a", "mutual", "first_ts", "last_ts"))


def reply_times(spark: SparkSession, data_dir: str, chunk_seconds: int = 86_400) -> DataFrame:
    """The receiver's next message back to the sender, strictly later.

    Messages of a pair are cut into time chunks so no ordered window holds
    more than one chunk of a busy pair.  Inside a chunk a range frame over
    the messages at least one microsecond after the row finds the earliest later message
    from each side; a small per-pair-chunk table carries the earliest
    message of each side in the chunks that follow.
    """
    msgs = (_pairs(distinct_messages(load(spark, data_dir, "messages"), drop_self=True))
            .withColumn("_us", F.unix_micros("ts"))
            .withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000))))
    from_a = F.col("user_id") == F.col("user_a")
    pair = ["user_a", "user_b"]
    chunks = msgs.groupBy(*pair, "_chunk").agg(F.min(F.when(from_a, F.col("_us"))).alias("_ca"),
                                               F.min(F.when(~from_a, F.col("_us"))).alias("_cb"))
    # Both frames run from the latest message back, so each row adds to a running minimum.
    later = Window.partitionBy(*pair).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*pair, "_chunk", F.min("_ca").over(later).alias("_later_a"),
                           F.min("_cb").over(later).alias("_later_b"))
    w = Window.partitionBy(*pair, "_chunk").orderBy(-F.col("_us")).rangeBetween(Window.unboundedPreceding, -1)
    rows = msgs.join(chunks, [*pair, "_chunk"])
    nxt_a = F.coalesce(F.min(F.when(from_a, F.col("_us"))).over(w), F.col("_later_a"))
    nxt_b = F.coalesce(F.min(F.when(~from_a, F.col("_us"))).over(w), F.col("_later_b"))
    out = rows.withColumn("_reply", F.when(from_a, nxt_b).otherwise(nxt_a))
    return out.select(
        "msg_id", "user_id", "receiver_id", "ts", F.timestamp_micros("_reply").alias("replied_at"),
        ((F.col("_reply") - F.col("_us")).cast("double") / 1e6).alias("reply_seconds"))


def messenger_components(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = load(spark, data_dir, "messages").where(
        F.col("user_id").isNotNull() & F.col("receiver_id").isNotNull() & (F.col("user_id") != F.col("receiver_id")))
    pairs = msgs.select(F.col("user_id").alias("a"), F.col("receiver_id").alias("b"))
    comp = connected_components(pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return join_grouped(comp, sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size")


def messenger_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct contacts, and the densest group of contacts that they belong to."""
    msgs = load(spark, data_dir, "messages").where(F.col("user_id").isNotNull() & F.col("receiver_id").isNotNull())
    cores = core_numbers(msgs.select(F.col("user_id").alias("a"), F.col("receiver_id").alias("b")))
    return cores.select(F.col("node").alias("user_id"), F.col("neighbours").alias("contacts"), F.col("core").cast("int"))


def messenger_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    msgs = distinct_messages(load(spark, data_dir, "messages"), drop_self=True).where(
        F.col("user_id").isNotNull() & F.col("receiver_id").isNotNull())
    weights = msgs.groupBy(F.col("user_id").alias("src"), F.col("receiver_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    return pagerank(weights, damping).select(F.col("node").alias("user_id"), "rank")


def reply_rate_by_day(spark: SparkSession, data_dir: str, within_seconds: int = 3600) -> DataFrame:
    """Messenger responsiveness per UTC day a message was sent: messages,
    those answered at all, those answered within ``within_seconds``, and the
    median reply time of the answered ones in whole seconds begun.

    Replies are counted per second first, so the median is taken over at most
    one count for each second of the log, however many messages a day has."""
    replies = reply_times(spark, data_dir)
    per_second = replies.groupBy(utc_date("ts").alias("event_date"), F.floor("reply_seconds").alias("_second")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("reply_seconds") <= within_seconds).alias("_within"))
    return (per_second.groupBy("event_date")
            .agg(F.sum("_n").alias("messages"),
                 F.coalesce(F.sum(F.when(F.col("_second").isNotNull(), F.col("_n"))), F.lit(0)).alias("replied"),
                 F.sum("_within").alias("replied_within"),
                 F.percentile("_second", 0.5, F.col("_n")).alias("median_reply_seconds"))
            .select("event_date", "messages", "replied", "replied_within",
                    safe_div("replied", "messages").alias("reply_rate"),
                    safe_div("replied_within", "messages").alias("reply_within_rate"), "median_reply_seconds"))
