"""Salted hashes for repeatable assignment of users to arms and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_u32(text: Column) -> Column:
    """First 8 hex digits of the lower-case md5 of ``text``, as an unsigned
    32-bit integer (0 to 4294967295) in a bigint."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def salted_hash(salt: str, *parts) -> Column:
    """``md5_u32(salt + ':' + part1 + ':' + part2 ...)``, ids in decimal."""
    pieces = [F.lit(salt)]
    for p in parts:
        col = F.col(p) if isinstance(p, str) else p
        pieces.append(col.cast("string"))
    return md5_u32(F.concat_ws(":", *pieces))
