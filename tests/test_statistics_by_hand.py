"""Statistics of both experiments and the daily slices against plain-Python sums over the same rows."""

import hashlib
import math
import statistics
from pathlib import Path

import duckdb
import pytest

import quarry
from quarry.plans import activity, feed_test, site_test
from tests.conftest import data_root
from tests.test_feed_experiment import units as feed_units
from tests.test_feed_experiment import welch

UNITS_SQL = Path(quarry.__file__).parent / "plans" / "sql" / "unit_metrics.sql"


def data_dir():
    return f"{data_root()}/sf0.01"


def connect():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("exposures", "site_events", "feed_actions", "messages", "app_users"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir()}/{name}.parquet'")
    return con


def site_units():
    """(variant, revenue, revenue of the 14 days before exposure) per user."""
    return connect().execute(f"""
        WITH u AS ({UNITS_SQL.read_text()}),
        p AS (SELECT DISTINCT ON (event_id) * FROM site_events WHERE event_type = 'purchase' AND event_id IS NOT NULL)
        SELECT u.variant, u.revenue::DOUBLE, coalesce((SELECT sum(p.amount) FROM p WHERE p.user_id = u.user_id
            AND p.ts >= u.exposed_at - INTERVAL 14 DAY AND p.ts < u.exposed_at), 0)::DOUBLE FROM u""").fetchall()


def test_feed_rank_test_counts_pairs(spark):
    rows = feed_units(data_dir())
    control = [likes / views for _, g, views, likes in rows if g == 1]
    treated = [likes / views for _, g, views, likes in rows if g == 2]
    wins = sum((t > c) + (t == c) / 2 for t in treated for c in control)
    r = feed_test.user_ctr_rank_test(spark, data_dir()).first()
    assert (r.n_control, r.n_treatment, r.u_stat) == (len(control), len(treated), wins)
    both = control + treated
    n, ties = len(both), sum(k ** 3 - k for k in map(both.count, set(both)))
    variance = len(control) * len(treated) / 12 * (n + 1 - ties / (n * (n - 1)))
    z = (wins - len(control) * len(treated) / 2) / math.sqrt(variance)
    assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_revenue_adjusted_by_earlier_revenue(spark):
    rows = site_units()
    y, x = [r[1] for r in rows], [r[2] for r in rows]
    theta = statistics.covariance(x, y) / statistics.variance(x)
    mean = statistics.fmean(x)
    adjusted = [(v, b - theta * (a - mean)) for v, b, a in rows]
    diff, t_stat, df = welch([a for v, a in adjusted if v == "control"], [a for v, a in adjusted if v == "treatment"])
    r = site_test.cuped_revenue_test(spark, data_dir()).first()
    assert [r.theta, r.diff, r.t_stat, r.df] == pytest.approx([theta, diff, t_stat, df])
    assert r.variance_reduction == pytest.approx(1 - statistics.variance([a for _, a in adjusted]) / statistics.variance(y))


def test_revenue_bootstrap_and_readout(spark):
    rows = site_units()
    control, treated = [r[1] for r in rows if r[0] == "control"], [r[1] for r in rows if r[0] == "treatment"]
    diff, t_stat, _ = welch(control, treated)
    r = site_test.bootstrap_revenue_diff(spark, data_dir()).first()
    assert r.reps_used == 200 and r.observed_diff == pytest.approx(diff)
    # The interval of resampled means is about as wide as the one by the normal approximation.
    assert r.ci_low < diff < r.ci_high
    assert r.ci_high - r.ci_low == pytest.approx(2 * 1.96 * diff / t_stat, rel=0.3)
    readout = {row.metric: row for row in site_test.experiment_readout(spark, data_dir()).collect()}
    revenue = readout["revenue"]
    assert (revenue.n_control, revenue.n_treatment) == (len(control), len(treated))
    assert [revenue.mean_control, revenue.diff, revenue.stat] == pytest.approx([statistics.fmean(control), diff, t_stat])


def test_daily_slices_hold_all_actions(spark, scratch_dir):
    want = connect().execute("""
        WITH f AS (SELECT DISTINCT * FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')),
        m AS (SELECT DISTINCT ON (msg_id) * FROM messages WHERE user_id <> receiver_id)
        SELECT day, sum(views)::BIGINT, sum(likes)::BIGINT, sum(sent)::BIGINT FROM (
            SELECT ts::DATE AS day, (lower(trim(action)) = 'view')::INT AS views, (lower(trim(action)) = 'like')::INT AS likes, 0 AS sent FROM f
            UNION ALL SELECT ts::DATE, 0, 0, 1 FROM m) GROUP BY day""").fetchall()
    slices = activity.daily_slice_etl(spark, data_dir(), out_dir=f"{scratch_dir}/all_days")
    got = slices.where("dimension = 'os'").groupBy("event_date").agg({"views": "sum", "likes": "sum", "messages_sent": "sum"})
    got = got.select("event_date", "sum(views)", "sum(likes)", "sum(messages_sent)").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_random_splits_reject_as_often_as_by_hand(spark):
    users = connect().execute(f"SELECT user_id, converted FROM ({UNITS_SQL.read_text()})").fetchall()
    used = rejected = 0
    for split in range(200):
        n, won = [0, 0], [0, 0]
        for user, converted in users:
            arm = int(hashlib.md5(f"aa{split}:{user}".encode()).hexdigest()[:8], 16) % 2
            n[arm] += 1
            won[arm] += converted
        pooled = sum(won) / sum(n)
        error = math.sqrt(pooled * (1 - pooled) * (1 / n[0] + 1 / n[1]))
        if error:
            used += 1
            rejected += math.erfc(abs(won[1] / n[1] - won[0] / n[0]) / error / math.sqrt(2)) < 0.05
    r = site_test.aa_check(spark, data_dir()).first()
    assert (r.splits_used, r.rejections) == (used, rejected)
