"""Feed experiment tests against plain-Python statistics on the same units."""

import hashlib
import math
from collections import defaultdict

import duckdb
import pytest

from quarry.plans import activity, feed_test
from tests.conftest import data_root


def units(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH v AS (SELECT DISTINCT * FROM '{data_dir}/feed_actions.parquet'
                   WHERE lower(trim(action)) IN ('view', 'like')),
        u AS (SELECT user_id, count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
                     count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes FROM v GROUP BY user_id)
        SELECT u.user_id, a.exp_group, u.views, u.likes FROM u JOIN '{data_dir}/app_users.parquet' a USING (user_id)
        WHERE a.exp_group IN (1, 2) AND u.views > 0""").fetchall()
    return rows


def welch(c, t):
    nc, nt = len(c), len(t)
    mc, mt = sum(c) / nc, sum(t) / nt
    vc = sum((x - mc) ** 2 for x in c) / (nc - 1) / nc
    vt = sum((x - mt) ** 2 for x in t) / (nt - 1) / nt
    tstat = (mt - mc) / math.sqrt(vc + vt)
    df = (vc + vt) ** 2 / (vc ** 2 / (nc - 1) + vt ** 2 / (nt - 1))
    return mt - mc, tstat, df


def sf():
    return f"{data_root()}/sf0.01"


def test_user_ctr_ttest(spark):
    rows = units(sf())
    c = [l / v for _, g, v, l in rows if g == 1]
    t = [l / v for _, g, v, l in rows if g == 2]
    diff, tstat, df = welch(c, t)
    r = feed_test.user_ctr_ttest(spark, sf()).first()
    assert (r.n_control, r.n_treatment) == (len(c), len(t))
    assert r.diff == pytest.approx(diff) and r.t_stat == pytest.approx(tstat) and r.df == pytest.approx(df)
    assert 0 < r.p_value < 1


def test_smoothed_and_linearised(spark):
    rows = units(sf())
    g = {}
    for grp in (1, 2):
        g[grp] = sum(l for _, gg, v, l in rows if gg == grp) / sum(v for _, gg, v, l in rows if gg == grp)
    c = [(l + 5 * g[1]) / (v + 5) for _, gg, v, l in rows if gg == 1]
    t = [(l + 5 * g[2]) / (v + 5) for _, gg, v, l in rows if gg == 2]
    diff, tstat, _ = welch(c, t)
    r = feed_test.smoothed_ctr_test(spark, sf()).first()
    assert r.global_ctr_control == pytest.approx(g[1]) and r.t_stat == pytest.approx(tstat)
    lin_c = [l - g[1] * v for _, gg, v, l in rows if gg == 1]
    lin_t = [l - g[1] * v for _, gg, v, l in rows if gg == 2]
    diff, tstat, _ = welch(lin_c, lin_t)
    r = feed_test.linearized_likes_test(spark, sf()).first()
    assert r.mean_control == pytest.approx(0.0, abs=1e-9) and r.t_stat == pytest.approx(tstat)


def test_bucket_ctr(spark):
    rows = units(sf())
    sums = defaultdict(lambda: [0, 0])
    for u, gg, v, l in rows:
        b = int(hashlib.md5(f"bucket:{u}".encode()).hexdigest()[:8], 16) % 50
        sums[(gg, b)][0] += l
        sums[(gg, b)][1] += v
    c = [l / v for (gg, _), (l, v) in sums.items() if gg == 1]
    t = [l / v for (gg, _), (l, v) in sums.items() if gg == 2]
    diff, tstat, df = welch(c, t)
    r = feed_test.bucket_ctr_test(spark, sf()).first()
    assert (r.buckets_control, r.buckets_treatment) == (len(c), len(t))
    assert r.t_stat == pytest.approx(tstat) and r.df == pytest.approx(df)


def test_feed_bootstrap_interval_brackets_observed(spark):
    r = feed_test.feed_ctr_bootstrap(spark, sf()).first()
    assert r.reps_used == 1000
    assert r.ci_low <= r.observed_diff <= r.ci_high
    assert 0.0 <= r.share_positive <= 1.0


def test_daily_slices_agree_across_dimensions_and_rerun_one_day(spark, scratch_dir):
    out = f"{scratch_dir}/slices"
    full = activity.daily_slice_etl(spark, f"{data_root()}/odd", out_dir=out).collect()
    totals = defaultdict(lambda: defaultdict(int))
    for r in full:
        totals[(r.event_date, r.dimension)]["views"] += r.views
        totals[(r.event_date, r.dimension)]["messages_sent"] += r.messages_sent
    days = {d for d, _ in totals}
    for d in days:
        assert totals[(d, "gender")] == totals[(d, "os")] == totals[(d, "age_band")]
    day = sorted(days)[3]
    again = activity.daily_slice_etl(spark, f"{data_root()}/odd", days=[day], out_dir=out).collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r) for r in full if r.event_date == day)
    assert spark.read.parquet(out).count() == len(full)
