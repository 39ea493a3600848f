"""Invariants every report must satisfy, checked on the test tables and on
the odd copy with NULLs, repeats and repeated keys."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.plans import activity, feed, hotels, messenger, shop, site_test
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def d(scale):
    return f"{data_root()}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_feed_daily_and_flow_laws(spark, scale):
    for r in feed.daily_engagement(feed.valid_feed(feed.load(spark, d(scale), "feed_actions"))).collect():
        assert r.users <= r.views + r.likes
    rows = feed.audience_flow(spark, d(scale)).orderBy("week_start").collect()
    active = {r.period_start: r.active_users for r in activity.active_users(spark, d(scale)).collect() if r.grain == "week"}
    weekly_feed = defaultdict(int)
    prev_total = None
    for i, r in enumerate(rows):
        total = r.new_users + r.retained_users + r.returned_users
        if i == 0:
            assert r.retained_users == r.returned_users == r.lost_users == 0
        else:
            assert r.retained_users + r.lost_users == prev_total
        prev_total = total
        weekly_feed[r.week_start] = total
    for week, n in weekly_feed.items():
        assert n <= active.get(week, 0)


@pytest.mark.parametrize("scale", SCALES)
def test_active_user_laws(spark, scale):
    rows = activity.active_users(spark, d(scale)).collect()
    day = {r.period_start: r.active_users for r in rows if r.grain == "day"}
    for r in rows:
        if r.grain == "week":
            days = [n for k, n in day.items() if 0 <= (k - r.period_start).days < 7]
        elif r.grain == "month":
            days = [n for k, n in day.items() if (k.year, k.month) == (r.period_start.year, r.period_start.month)]
        else:
            continue
        assert max(days) <= r.active_users <= sum(days)
    for r in activity.rolling_active_users(spark, d(scale)).collect():
        assert r.dau <= r.wau <= r.mau


@pytest.mark.parametrize("scale", SCALES)
def test_overlap_and_messenger_laws(spark, scale):
    msgs = messenger.distinct_messages(messenger.load(spark, d(scale), "messages"))
    total = msgs.count()
    assert messenger.messenger_activity(spark, d(scale)).agg(F.sum("messages")).first()[0] == total
    non_self = msgs.where(F.col("user_id") != F.col("receiver_id")).count()
    pairs = messenger.message_pairs(spark, d(scale))
    assert pairs.agg(F.sum(F.col("a_to_b") + F.col("b_to_a"))).first()[0] == non_self
    assert pairs.where(F.col("user_a") >= F.col("user_b")).count() == 0
    for r in messenger.reply_times(spark, d(scale)).where(F.col("reply_seconds").isNotNull()).collect():
        assert r.reply_seconds > 0


@pytest.mark.parametrize("scale", SCALES)
def test_retention_laws(spark, scale):
    for r in feed.cohort_retention(spark, d(scale)).where("week_n = 0").collect():
        assert r.retention == 1.0
    for r in feed.retention_by_source(spark, d(scale)).where("day_n = 0").collect():
        assert r.retention == 1.0
    for r in shop.revenue_cohorts(spark, d(scale)).where("month_n = 0").collect():
        assert r.retention == 1.0


@pytest.mark.parametrize("scale", SCALES)
def test_hotel_laws(spark, scale):
    shares = defaultdict(float)
    for r in hotels.lead_time_histogram(spark, d(scale)).collect():
        shares[r.is_canceled] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())
    cur = hotels.current_bookings(hotels.load(spark, d(scale), "hotel_bookings"))
    nights = cur.where(~F.col("is_canceled")).select(
        F.sum(F.greatest(F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights"), F.lit(0)))).first()[0]
    assert hotels.nightly_occupancy(spark, d(scale)).agg(F.sum("rooms_taken")).first()[0] == nights
    revpar = hotels.hotel_revpar(spark, d(scale))
    assert revpar.agg(F.sum("room_nights")).first()[0] == nights
    for r in revpar.where(F.col("rooms_available").isNotNull()).collect():
        assert r.revpar == pytest.approx(r.occupancy * r.adr)
    for r in hotels.booking_seasonality(spark, d(scale)).collect():
        assert r.total == sum(getattr(r, f"m{m:02d}") for m in range(1, 13))


@pytest.mark.parametrize("scale", SCALES)
def test_shop_laws(spark, scale):
    pairs = shop.basket_pairs(spark, d(scale)).collect()
    for r in pairs:
        assert r.confidence_ab <= 1 and r.confidence_ba <= 1
        assert r.lift == pytest.approx(r.confidence_ab * r.confidence_ba / r.support)
    abc = shop.abc_classes(spark, d(scale)).orderBy("rank").collect()
    assert abc[0].abc_class == "A" and [r.rank for r in abc] == list(range(1, len(abc) + 1))
    for r in shop.rfm_segments(spark, d(scale)).collect():
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5


@pytest.mark.parametrize("scale", SCALES)
def test_experiment_laws(spark, scale):
    units = site_test.unit_metrics(spark, d(scale))
    converted = {r.variant: r[1] for r in units.groupBy("variant").agg(F.count_if("converted")).collect()}
    cum = site_test.cumulative_conversion(spark, d(scale)).orderBy("variant", "hour").collect()
    last = {}
    for r in cum:
        assert r.converted >= last.get(r.variant, 0)
        last[r.variant] = r.converted
    assert last == {k: v for k, v in converted.items()}
    funnel = site_test.site_funnel(spark, d(scale)).orderBy("variant", "step_no").collect()
    for a, b in zip(funnel, funnel[1:]):
        if a.variant == b.variant:
            assert b.users <= a.users
    for r in site_test.segment_effects(spark, d(scale)).collect():
        if r.p_value is not None:
            assert r.p_holm >= r.p_value - 1e-15
    c = site_test.conversion_test(spark, d(scale)).first()
    if c.z is not None:
        assert c.ci_low <= c.diff <= c.ci_high
