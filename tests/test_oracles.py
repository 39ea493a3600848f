"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from quarry.plans import activity, feed, feed_test, hotels, ingest, messenger, shop, site_test
from tests.conftest import data_root
from tests.oracle import SQL_DIR, assert_same, duck, sql_for

MODULES = (feed, activity, messenger, hotels, shop, site_test, feed_test, ingest)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_root()
    data_dir = f"{root}/{scale}" if scale != "odd" else f"{root.rstrip('/')}/odd"
    df = job(name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql_for(name))
