"""Joins that a hot key may not hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_grouped(rows: DataFrame, grouped: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``grouped``, a table that was grouped by ``key``.

    Spark would join right where it grouped, and then a hot key's rows all meet
    in one task: adaptive execution only splits joins whose two sides both come
    straight from a shuffle.  A computed key makes the small grouped side
    shuffle once more, so that it can.
    """
    others = [c for c in grouped.columns if c != key]
    return rows.join(grouped.select(F.greatest(key, key).alias(key), *others), key)
