"""Sessionisation that does not put a heavy user into one task.

Time is cut into slots as long as the gap.  Rows of a user in one slot always
share a session, so each slot is first summed to one row, and only those are
put in order: however active a user is, they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(rows: DataFrame, counts: dict[str, Column], user: str = "user_id", ts: str = "ts", gap_seconds: int = 1800) -> DataFrame:
    """(user, session_start, session_end, counts): ``counts`` names sums over the rows of a session.

    A new session starts when the gap to the user's previous row is strictly
    longer than ``gap_seconds``; rows at the same instant share a session.
    """
    gap = gap_seconds * 1_000_000
    us = F.unix_micros(ts)
    slots = rows.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).groupBy(user, (us - F.pmod(us, F.lit(gap))).alias("_slot")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), *(F.sum(c).alias(name) for name, c in counts.items()))
    order = Window.partitionBy(user).orderBy("_slot")
    before = F.lag("_last").over(order)
    opened = slots.withColumn("_opens", F.when(before.isNull() | (F.col("_first") - before > gap), F.col("_first")))
    return (opened.withColumn("_start", F.max("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(user, "_start").agg(F.max("_last").alias("_end"), *(F.sum(name).alias(name) for name in counts))
            .select(user, F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros("_end").alias("session_end"), *counts))
