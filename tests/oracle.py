"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("app_users", "posts", "feed_actions", "messages", "hotels", "hotel_bookings", "shoppers",
          "purchase_lines", "exposures", "site_events")
SQL_DIR = Path(__file__).resolve().parents[1] / "quarry" / "plans" / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def columns_of_duck(con, sql):
    return [d[0] for d in con.execute(sql).description]


def assert_same(spark_df, con, sql, rel=1e-6):
    assert spark_df.columns == columns_of_duck(con, sql)
    got, want = rows_of_spark(spark_df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, oracle {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
