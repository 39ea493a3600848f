"""The best unseen items of every user, from the factors of a trained model.

Users are dealt into groups and items into shelves of bounded size, and a task
scores one group against one shelf.  Factors are never negative, so the largest
entries of a block of items bound every score in it: blocks that cannot improve
on what a user already has are passed over, and the result stays exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_USERS, SHELF_ITEMS = 1 << 16, 1 << 18
_BLOCK_ITEMS, _BATCH_USERS = 256, 1024


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _alike(factors: np.ndarray) -> np.ndarray:
    """An order that puts rows with the same strongest factor together, longest first."""
    length = np.linalg.norm(factors, axis=1)
    return np.lexsort((-length, factors.argmax(axis=1)))


def top_unseen(users: np.ndarray, items: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, item rows) of the ``k`` best items per user; -inf where a user has no more unseen ones.

    ``seen`` holds pairs (user row, item row), ordered by item row.
    """
    best, at = np.full((len(users), k), -np.inf, np.float32), np.zeros((len(users), k), np.int64)
    starts = np.arange(0, len(items), _BLOCK_ITEMS)
    bounds = users @ np.maximum.reduceat(items, starts).T * np.float32(1.00001)  # room for rounding
    edges = np.searchsorted(seen[1], np.append(starts, len(items)))
    for b in np.argsort(-bounds.mean(axis=0)):
        rows = np.flatnonzero(bounds[:, b] > best[:, -1])
        if not len(rows):
            continue
        scores = users[rows] @ items[starts[b]:starts[b] + _BLOCK_ITEMS].T
        place = np.full(len(users), -1)
        place[rows] = np.arange(len(rows))
        who, what = (s[edges[b]:edges[b + 1]] for s in seen)
        here = place[who] >= 0
        scores[place[who[here]], what[here] - starts[b]] = -np.inf
        better = scores.max(axis=1) > best[rows, -1]
        rows, scores = rows[better], np.hstack([best[rows[better]], scores[better]])
        found = np.hstack([at[rows], np.broadcast_to(np.arange(starts[b], starts[b] + scores.shape[1] - k), (len(rows), scores.shape[1] - k))])
        if scores.shape[1] > 2 * k:
            kept = np.argpartition(-scores, k, axis=1)[:, :k]
            scores, found = np.take_along_axis(scores, kept, 1), np.take_along_axis(found, kept, 1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best[rows], at[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
    return best, at


def _score(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best_of_shelf(users: pa.Table, items: pa.Table) -> pa.Table:
        parts = {"user": [np.empty(0, np.int32)], "item": [np.empty(0, np.int32)], "score": [np.empty(0, np.float32)]}
        if users.num_rows and items.num_rows:
            factors, ids = _matrix(items["features"]), items["item"].to_numpy()
            order = _alike(factors)
            factors, ids = factors[order], ids[order]
            by_id = np.argsort(ids)
            users = users.take(_alike(_matrix(users["features"])))
            for first in range(0, users.num_rows, _BATCH_USERS):
                batch = users.slice(first, _BATCH_USERS)
                lists = batch["seen"].combine_chunks()
                who, what = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
                near = by_id[np.minimum(np.searchsorted(ids, what, sorter=by_id), len(ids) - 1)]
                here = np.flatnonzero(ids[near] == what)
                here = here[np.argsort(near[here], kind="stable")]
                best, at = top_unseen(_matrix(batch["features"]), factors, (who[here], near[here]), k)
                real = np.isfinite(best)
                parts["user"].append(np.repeat(batch["user"].to_numpy(), real.sum(axis=1)))
                parts["item"].append(ids[at[real]])
                parts["score"].append(best[real])
        return pa.table({name: np.concatenate(found) for name, found in parts.items()})
    return best_of_shelf


def recommend_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user, item, score, rank): each user's ``k`` best items that they have not seen, or all of them if fewer.

    ``users`` (user, features) and ``items`` (item, features) hold int ids and
    the non-negative factors of a model, ``seen`` distinct pairs (user, item).
    """
    groups, shelves = users.count() // GROUP_USERS + 1, items.count() // SHELF_ITEMS + 1
    known = seen.groupBy("user").agg(F.collect_list("item").alias("seen"))
    left = users.join(known, "user", "left").select(
        F.pmod("user", F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("shelf"),
        "user", "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"))
    right = items.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.pmod("item", F.lit(shelves)).alias("shelf"),
                         "item", "features")
    found = left.groupBy("group", "shelf").cogroup(right.groupBy("group", "shelf")).applyInArrow(_score(k), "user int, item int, score float")
    ranked = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
