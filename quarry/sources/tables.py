"""Reading the raw tables.

Every table lives at ``<data_dir>/<name>.parquet`` and is read with its
declared schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load one raw table with its declared schema.

    Text formats are read in FAILFAST mode: a malformed record is an error,
    never a silent NULL.
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
        if fmt == "csv":
            reader = reader.option("header", "true")
    path = table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}.{fmt}"
    return reader.load(path)
