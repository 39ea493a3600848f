"""Hand-made tables with boundary cases: ties, exact window edges, gaps, odd rows."""

import datetime as dt

from quarry.plans import activity, feed, messenger, site_test
from tests.tables import ts, write_tables


def feed_row(user, post, action, when, received=None, os_="iOS", version="1.0"):
    return {"user_id": user, "post_id": post, "action": action, "ts": ts(when),
            "received_at": ts(received or when), "os": os_, "app_version": version}


def test_sessions_split_only_on_gaps_longer_than_30_minutes(spark, scratch_dir):
    rows = [
        feed_row(1, 10, "view", "2026-03-01 10:00:00"),
        feed_row(1, 10, "view", "2026-03-01 10:30:00"),          # exactly 30 minutes: same session
        feed_row(1, 11, "like", "2026-03-01 11:00:00.000001"),   # 30 minutes + 1 microsecond: new session
        feed_row(1, 11, "like", "2026-03-01 11:00:00.000001"),   # exact copy counts once
        feed_row(1, 12, " View ", "2026-03-01 11:00:00.000001"),  # same instant, stray case: same session
        feed_row(1, 13, "view", "2026-03-01 23:50:00"),
        feed_row(1, 13, "like", "2026-03-02 00:10:00"),          # crosses midnight inside one session
        feed_row(1, 14, "repost", "2026-03-02 00:20:00"),        # invalid action is ignored
        feed_row(2, 10, None, "2026-03-01 10:00:00"),
    ]
    d = write_tables(spark, scratch_dir, {"feed_actions": rows})
    got = sorted((r.session_start.isoformat(), r.actions, r.views, r.likes, r.duration_seconds)
                 for r in feed.feed_sessions(spark, d).collect())
    assert got == [
        ("2026-03-01T10:00:00", 2, 2, 0, 1800.0),
        ("2026-03-01T11:00:00.000001", 2, 1, 1, 0.0),
        ("2026-03-01T23:50:00", 2, 1, 1, 1200.0),
    ]


def test_metric_changes_leave_missing_days_null(spark, scratch_dir):
    rows = [feed_row(1, 1, "view", "2026-03-01 10:00:00"), feed_row(2, 1, "view", "2026-03-03 10:00:00"),
            feed_row(2, 1, "like", "2026-03-08 10:00:00")]
    d = write_tables(spark, scratch_dir, {"feed_actions": rows})
    got = {(r.event_date.isoformat(), r.metric): r for r in feed.feed_metric_changes(spark, d).collect()}
    r = got[("2026-03-03", "views")]
    assert r.prev_1 is None and r.abs_change_1 is None and r.rel_change_1 is None
    r = got[("2026-03-08", "views")]
    assert r.value == 0 and r.prev_7 == 1 and r.rel_change_7 == -1.0
    r = got[("2026-03-08", "likes")]
    assert r.prev_7 == 0 and r.abs_change_7 == 1 and r.rel_change_7 is None


def test_daily_report_ctr_null_without_views(spark, scratch_dir):
    d = write_tables(spark, scratch_dir, {"feed_actions": [feed_row(1, 1, "like", "2026-03-01 10:00:00")]})
    r = feed.feed_daily_report(spark, d, out_dir=f"{scratch_dir}/report").first()
    assert (r.users, r.views, r.likes, r.ctr) == (1, 0, 1, None)


def test_audience_flow_new_retained_lost_returned(spark, scratch_dir):
    # Mondays 2026-03-02, 03-09, 03-16, 03-23: user 1 active in weeks 1, 2 and 4.
    rows = [feed_row(1, 1, "view", "2026-03-02 10:00:00"), feed_row(1, 1, "view", "2026-03-10 10:00:00"),
            feed_row(1, 1, "view", "2026-03-25 10:00:00")]
    d = write_tables(spark, scratch_dir, {"feed_actions": rows})
    got = [(r.week_start.isoformat(), r.new_users, r.retained_users, r.returned_users, r.lost_users)
           for r in feed.audience_flow(spark, d).orderBy("week_start").collect()]
    assert got == [("2026-03-02", 1, 0, 0, 0), ("2026-03-09", 0, 1, 0, 0),
                   ("2026-03-16", 0, 0, 0, 1), ("2026-03-23", 0, 0, 1, 0)]


def test_rolling_users_cover_quiet_days(spark, scratch_dir):
    rows = [feed_row(1, 1, "view", "2026-03-01 10:00:00"), feed_row(2, 1, "view", "2026-03-05 10:00:00"),
            feed_row(1, 1, "view", "2026-03-12 10:00:00")]
    d = write_tables(spark, scratch_dir, {"feed_actions": rows, "messages": []})
    got = {r.event_date.day: (r.dau, r.wau, r.mau) for r in activity.rolling_active_users(spark, d).collect()}
    assert len(got) == 12
    assert got[1] == (1, 1, 1) and got[3] == (0, 1, 1) and got[7] == (0, 2, 2)
    assert got[8] == (0, 1, 2) and got[11] == (0, 1, 2) and got[12] == (1, 1, 2)


def test_reply_times_ignore_same_instant_and_self(spark, scratch_dir):
    def m(i, a, b, when):
        return {"msg_id": i, "user_id": a, "receiver_id": b, "ts": ts(when), "received_at": ts(when), "os": "iOS",
                "chars": 3}
    rows = [m(1, 1, 2, "2026-03-01 10:00:00"), m(2, 2, 1, "2026-03-01 10:00:00"),
            m(3, 1, 2, "2026-03-01 10:05:00"), m(4, 2, 1, "2026-03-01 10:07:30.5"),
            m(4, 2, 1, "2026-03-01 10:07:30.5"), m(5, 1, 1, "2026-03-01 10:08:00")]
    d = write_tables(spark, scratch_dir, {"messages": rows})
    got = {r.msg_id: r.reply_seconds for r in messenger.reply_times(spark, d).collect()}
    assert got == {1: 450.5, 2: 300.0, 3: 150.5, 4: None}


def _site_case(spark, scratch_dir):
    exp = [
        {"user_id": 1, "exposed_at": ts("2026-03-02 00:00:00"), "grp": "Control ", "landing_page": "old_page",
         "device": "mobile"},
        {"user_id": 2, "exposed_at": ts("2026-03-02 00:00:00"), "grp": "treatment", "landing_page": "new_page",
         "device": "desktop"},
        {"user_id": 3, "exposed_at": ts("2026-03-02 00:00:00"), "grp": "control", "landing_page": "old_page",
         "device": "mobile"},
        {"user_id": 3, "exposed_at": ts("2026-03-03 00:00:00"), "grp": "treatment", "landing_page": "new_page",
         "device": "mobile"},
        {"user_id": 4, "exposed_at": ts("2026-03-02 00:00:00"), "grp": "treatment", "landing_page": "old_page",
         "device": "mobile"},
    ]

    def e(i, u, kind, when, amount=None):
        return {"event_id": i, "user_id": u, "ts": ts(when), "received_at": ts(when), "event_type": kind,
                "page": "/", "amount": amount, "user_agent": "test-agent", "props": None}
    from decimal import Decimal
    ev = [e(1, 1, "purchase", "2026-03-02 00:00:00", Decimal("10.00")),     # at exposure: counts
          e(1, 1, "purchase", "2026-03-02 00:00:00", Decimal("10.00")),     # copy of the same event
          e(2, 1, "purchase", "2026-03-04 00:00:00", Decimal("99.00")),     # exactly 48 hours later: not counted
          e(3, 1, "page_view", "2026-03-02 01:00:00"),
          e(4, 2, "purchase", "2026-03-02 01:00:00", None),                 # missing amount adds 0
          e(5, 2, "add_to_cart", "2026-03-02 02:00:00"),
          e(6, 2, "page_view", "2026-03-02 00:30:00")]
    return write_tables(spark, scratch_dir, {"exposures": exp, "site_events": ev})


def test_unit_metrics_window_edges_and_inactive_users(spark, scratch_dir):
    d = _site_case(spark, scratch_dir)
    got = {r.user_id: r for r in site_test.unit_metrics(spark, d).collect()}
    assert set(got) == {1, 2}
    assert (got[1].purchases, float(got[1].revenue), got[1].converted, got[1].page_views) == (1, 10.0, True, 1)
    assert (got[2].purchases, float(got[2].revenue), got[2].converted, got[2].carts) == (1, 0.0, True, 1)


def test_funnel_requires_order(spark, scratch_dir):
    d = _site_case(spark, scratch_dir)
    got = {(r.variant, r.step_no): r.users for r in site_test.site_funnel(spark, d).collect()}
    # User 2 bought before adding to the cart, so the purchase step is not reached.
    assert got[("treatment", 1)] == 1 and got[("treatment", 2)] == 1 and got[("treatment", 3)] == 0
    assert got[("control", 1)] == 1 and got[("control", 2)] == 0


def test_cumulative_conversion_counts_exposure_instant(spark, scratch_dir):
    d = _site_case(spark, scratch_dir)
    got = {(r.variant, r.hour): r.converted for r in site_test.cumulative_conversion(spark, d).collect()}
    assert got[("control", 1)] == 1 and got[("treatment", 1)] == 0 and got[("treatment", 2)] == 1
    assert len(got) == 96


def test_empty_arm_gives_null_statistics(spark, scratch_dir):
    exp = [{"user_id": 1, "exposed_at": ts("2026-03-02 00:00:00"), "grp": "control", "landing_page": "old_page",
            "device": "mobile"}]
    d = write_tables(spark, scratch_dir, {"exposures": exp, "site_events": []})
    r = site_test.conversion_test(spark, d).first()
    assert r.n_treatment == 0 and r.z is None and r.p_value is None
    r = site_test.revenue_mean_test(spark, d).first()
    assert r.t_stat is None
    r = site_test.revenue_rank_test(spark, d).first()
    assert r.z is None
    r = site_test.cuped_revenue_test(spark, d).first()
    assert r.theta == 0.0 and r.t_stat is None and r.variance_reduction is None
    r = site_test.ctr_ratio_test(spark, d).first()
    assert r.ratio_control is None and r.z is None


def test_days_are_utc_whatever_the_session_zone(spark, scratch_dir):
    d = write_tables(spark, scratch_dir, {"feed_actions": [feed_row(1, 1, "view", "2026-03-01 23:30:00")]})
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.event_date for r in feed.daily_engagement(feed.valid_feed(
            spark.read.parquet(f"{d}/feed_actions.parquet"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2026, 3, 1)]
