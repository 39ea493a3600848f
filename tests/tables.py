"""Writing small hand-made tables with the declared schemas."""

import datetime as dt

from quarry.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An ISO instant in UTC, e.g. '2026-03-01 10:00:00.000001'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_tables(spark, data_dir: str, tables: dict) -> str:
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{data_dir}/{name}.parquet")
    return data_dir
