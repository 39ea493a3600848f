"""Physical-plan properties: fact rows never go through Python, scans read only
the columns a report needs, and filters reach the Parquet reader."""

import pytest

from quarry.plans import activity, feed, hotels, shop, site_test
from tests.conftest import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sf():
    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("job", [feed.feed_sessions, feed.top_posts, activity.rolling_active_users,
                                 hotels.booking_summary, shop.abc_classes, site_test.unit_metrics])
def test_no_python_on_fact_rows(spark, job):
    text = plan_text(job(spark, sf()))
    assert not any(node in text for node in PYTHON_NODES)


def test_python_only_on_the_summary_row(spark):
    text = plan_text(site_test.revenue_mean_test(spark, sf()))
    python_part = text[text.index("ArrowEvalPython"):]
    # Below the Python node there is the one-row aggregate of per-arm moments.
    assert "HashAggregate" in python_part


def test_scans_are_pruned_and_filtered(spark):
    text = plan_text(hotels.booking_summary(spark, sf()))
    assert "reservation_status" not in text and "market_segment" not in text
    text = plan_text(shop.lapsed_customers(spark, sf()))
    assert "Not(EqualTo(status,canceled))" in text
    assert "unit_price" not in text
