"""Reports over long logs go through them once."""

from quarry.plans.feed import feed_sessions
from quarry.plans.site_test import site_funnel
from tests.conftest import data_root


def logical_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_the_funnel_reads_events_once(spark):
    assert logical_plan(site_funnel(spark, f"{data_root()}/sf0.001")).count("Relation [event_id") == 1


def test_sessions_order_summed_slots_and_join_nothing(spark):
    plan = logical_plan(feed_sessions(spark, f"{data_root()}/sf0.001"))
    assert "Join" not in plan and plan.count("Relation [user_id") == 1
