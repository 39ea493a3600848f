"""Tables kept as versions of their rows: writers add, readers take the latest.

A version is never rewritten.  Adding one twice, or an old one late, does not
change what ``read_latest`` returns, so batches may come in any order and run
again after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.dedup import latest_per_key
from quarry.sources.sinks import folder_exists


def _versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)


def add_versions(changes: DataFrame, path: str, key: str, version: str, schema: T.StructType) -> None:
    """Add the latest version that ``changes`` holds of each key."""
    rows = latest_per_key(changes.select(*schema.names).where(F.col(key).isNotNull()), [key], version)
    rows.write.mode("append").parquet(path)


def merge_versions(changes: DataFrame, path: str, key: str, version: str, schema: T.StructType) -> None:
    """Like ``add_versions``, but leave out what the table already has, or has newer.

    That reads the table's keys and versions, which pays for large batches; a
    batch merged again adds no row.
    """
    known = _versions(changes.sparkSession, path, schema).groupBy(key).agg(F.max(version).alias("_known"))
    newer = changes.join(known, key, "left").where(F.col("_known").isNull() | (F.col(version) > F.col("_known")))
    add_versions(newer, path, key, version, schema)


def read_latest(spark: SparkSession, path: str, key: str, version: str, schema: T.StructType) -> DataFrame:
    """The latest version of every key."""
    return latest_per_key(_versions(spark, path, schema), [key], version)
