"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` per key, every column kept.

    Written as ``max_by`` over a struct of the row, an aggregate with a
    map-side partial step, so a key with many versions collapses before the
    shuffle.  Rows tied on (key, version) must be copies,
    so any of them serves.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)
