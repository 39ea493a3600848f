"""Feed sessions kept up to date while the action log comes in.

The state is the recent sessions of each user, kept together for groups of
users.  A late row may lengthen one or join two; what changed goes to a table of changes, and reading it gives each
session's last state.  Nothing written is ever taken away, so a batch that runs
twice only repeats its own changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from quarry.functions.text import norm
from quarry.functions.timecols import seconds_between
from quarry.plans.inputs import FEED_ACTIONS_VALID
from quarry.sources.schemas import FEED_ACTIONS
from quarry.sources.sinks import folder_exists
from quarry.streaming.jobs import FILES_PER_BATCH, read_stream

CHANGES = "user_id long, start long, end long, actions long, views long, likes long"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SECOND = 1_000_000
USER_GROUPS = 1024
_NO_USER = -2**63  # stands for null, which would turn the ids of a whole group into floats


def merge_sessions(sessions: list[tuple], gap: int) -> list[tuple]:
    """Join (start, end, actions, views, likes) that lie at most ``gap`` apart."""
    out: list[tuple] = []
    for start, end, *counts in sorted(sessions):
        if out and start - out[-1][1] <= gap:
            first, last, *so_far = out[-1]
            out[-1] = (first, max(last, end), *(a + b for a, b in zip(so_far, counts)))
        else:
            out.append((start, end, *counts))
    return out


class SessionKeeper(StatefulProcessor):
    """Sessions of a group of users.  Times are microseconds, those of timers milliseconds.

    A row arrives at most ``lateness`` after it happened, so once the log has
    passed that, a session is final and its state goes.  The state is one value
    of two integer tables: a batch reads and writes it once for all users of
    the group.
    """

    def __init__(self, gap: int, lateness: int):
        self.gap, self.lateness = gap, lateness

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("recent", "sessions binary, seen binary")

    def _recent(self) -> tuple[np.ndarray, np.ndarray]:
        """(user, start, end, actions, views, likes) of sessions, and (received, row) of rows met."""
        sessions, seen = self.state.get() or (b"", b"")
        return np.frombuffer(sessions, "<i8").reshape(-1, 6), np.frombuffer(seen, "<i8").reshape(-1, 2)

    def _keep(self, sessions: np.ndarray, seen: np.ndarray) -> None:
        """Store the state, with one timer for the time when the first session is final."""
        if len(sessions) or len(seen):
            self.state.update((sessions.astype("<i8").tobytes(), seen.astype("<i8").tobytes()))
        else:
            self.state.clear()
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(sessions):
            self.handle.registerTimer((int(sessions[:, 2].min()) + self.gap + self.lateness) // 1000 + 1)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        sessions, met = self._recent()
        seen, new = set(map(tuple, met.tolist())), defaultdict(list)
        for part in rows:
            for user, ts, received, row, view in zip(*(part[c].tolist() for c in ("user_id", "ts_us", "received_us", "row", "is_view"))):
                if (received, row) not in seen:
                    seen.add((received, row))
                    new[user].append((ts, ts, 1, int(view), int(not view)))
        if not new:
            return
        users = defaultdict(list)
        for user, *session in sessions.tolist():
            users[user].append(tuple(session))
        changed = []
        for user, actions in new.items():
            before = users[user]
            after = users[user] = merge_sessions(before + actions, self.gap)
            starts, known = {s[0] for s in after}, set(before)
            changed += [(user, *s) for s in after if s not in known] + [(user, s[0], s[0], 0, 0, 0) for s in before if s[0] not in starts]
        self._keep(np.array([(user, *s) for user, kept in users.items() for s in kept], "<i8"), np.array(list(seen), "<i8"))
        yield pd.DataFrame(changed, columns=["user_id", "start", "end", "actions", "views", "likes"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        received = timerValues.getCurrentWatermarkInMs() * 1000
        sessions, seen = self._recent()
        self._keep(sessions[sessions[:, 2] + self.gap + self.lateness >= received], seen[seen[:, 0] >= received])
        return iter(())


def feed_sessions(spark: SparkSession, source_dir: str, out_dir: str, gap_seconds: int = 1800, lateness_days: int = 3,
                  disorder: str = "1 day", available_now: bool = True, files_per_batch: int = FILES_PER_BATCH):
    """Sessions of valid feed actions, from a log read in the order of ``received_at``.

    Rows may be received up to ``lateness_days`` after they happened, and stand
    in the log up to ``disorder`` out of order.
    """
    log = read_stream(spark, source_dir, FEED_ACTIONS, files_per_batch).where(norm("action").isin(*FEED_ACTIONS_VALID))
    rows = log.withWatermark("received_at", disorder).select(
        F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users"), F.coalesce("user_id", F.lit(_NO_USER)).alias("user_id"),
        "received_at", F.unix_micros("ts").alias("ts_us"), F.unix_micros("received_at").alias("received_us"),
        F.xxhash64(*FEED_ACTIONS.names).alias("row"), (norm("action") == "view").alias("is_view"))
    changes = rows.groupBy("users").transformWithStateInPandas(
        SessionKeeper(gap_seconds * _SECOND, lateness_days * 86_400 * _SECOND), CHANGES, "Update", "EventTime")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.nullif("user_id", F.lit(_NO_USER)).alias("user_id"), F.timestamp_micros("start").alias("session_start"),
                     F.timestamp_micros("end").alias("session_end"), "actions", "views", "likes", F.lit(batch_id).alias("batch_id")) \
            .write.mode("append").parquet(f"{out_dir}/changes")

    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        writer = changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{out_dir}/_checkpoint")
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    finally:
        spark.conf.set(_PROVIDER, before)
    if not available_now:
        return query
    query.awaitTermination()
    return current_sessions(spark, out_dir)


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions as they now stand."""
    schema = "user_id long, session_start timestamp, session_end timestamp, actions long, views long, likes long, batch_id long"
    folder = f"{out_dir}/changes"
    changes = spark.read.schema(schema).parquet(folder) if folder_exists(spark, folder) else spark.createDataFrame([], schema)
    latest = changes.groupBy("user_id", "session_start").agg(
        F.max_by(F.struct("session_end", "actions", "views", "likes"), "batch_id").alias("last"))
    return latest.where("last.actions > 0").select("user_id", "session_start", "last.*").withColumn(
        "duration_seconds", seconds_between("session_end", "session_start"))
