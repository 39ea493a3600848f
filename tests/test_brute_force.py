"""Queries without reference SQL, checked against plain-Python computations
on the same test tables, or against the error bounds they promise."""

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.prefix import prefix_sums
from quarry.plans import activity, feed, hotels, messenger, models
from tests.conftest import data_root


def sf(scale="sf0.01"):
    return f"{data_root()}/{scale}"


def duck_rows(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def test_components_match_union_find(spark):
    msgs = duck_rows(f"SELECT user_id, receiver_id FROM '{sf()}/messages.parquet' WHERE user_id <> receiver_id")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in msgs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.user_id: (r.component_id, r.component_size) for r in messenger.messenger_components(spark, sf()).collect()}
    assert got == want


def test_pagerank_solves_the_equations(spark):
    msgs = duck_rows(f"SELECT DISTINCT ON (msg_id) user_id, receiver_id FROM '{sf()}/messages.parquet' "
                     "WHERE user_id <> receiver_id")
    nodes = sorted({u for m in msgs for u in m})
    ix = {u: i for i, u in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for a, b in msgs:
        w[ix[a], ix[b]] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    m = d * (p.T + np.outer(np.ones(n), dangling) / n)
    rank = np.linalg.solve(np.eye(n) - m, np.full(n, (1 - d) / n))
    got = {r.user_id: r.rank for r in messenger.messenger_pagerank(spark, sf()).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert min(got.values()) >= (1 - d) / n - 1e-15
    for u, i in ix.items():
        assert got[u] == pytest.approx(rank[i], rel=1e-9, abs=1e-12)


def test_prefix_sums_equal_a_global_running_sum(spark):
    rows = [(i, (i * 37) % 11, float((i * 13) % 7)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long, v double")
    got = {r.id: r.v_before for r in prefix_sums(df, "k", ["v"], descending=True, tiebreak=["id"], buckets=5).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = 0.0
    for rid, _, v in ordered:
        assert got[rid] == pytest.approx(total)
        total += v


def test_approx_active_users_within_five_percent(spark):
    exact = {r[0]: r[1] for r in duck_rows(
        f"SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT user_id) FROM ("
        f"SELECT user_id, ts FROM '{sf()}/feed_actions.parquet' WHERE lower(trim(action)) IN ('view','like') "
        f"UNION ALL SELECT user_id, ts FROM '{sf()}/messages.parquet') GROUP BY 1")}
    got = {r.event_date: r.approx_users for r in activity.approx_active_users(spark, sf()).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_post_reach_within_five_percent(spark):
    exact = dict(duck_rows(f"SELECT post_id, count(DISTINCT user_id) FROM '{sf()}/feed_actions.parquet' "
                           "WHERE lower(trim(action)) = 'view' GROUP BY 1"))
    got = {r.post_id: r.approx_reach for r in feed.approx_post_reach(spark, sf()).collect()}
    assert set(got) == set(exact)
    for post, n in exact.items():
        assert got[post] >= 1 and abs(got[post] - n) <= 0.05 * n


def test_approx_adr_quantiles_rank_error(spark):
    vals = defaultdict(list)
    for h, adr in duck_rows(
            f"SELECT hotel_id, adr FROM (SELECT DISTINCT ON (booking_id) * FROM '{sf()}/hotel_bookings.parquet' "
            "ORDER BY booking_id, updated_at DESC) WHERE NOT is_canceled "
            "AND stays_in_weekend_nights + stays_in_week_nights > 0"):
        vals[h].append(adr)
    got = hotels.approx_adr_quantiles(spark, sf()).collect()
    assert len(got) == 5 * len(vals)
    for r in got:
        xs = sorted(vals[r.hotel_id])
        n = len(xs)
        assert r.n == n
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, x in enumerate(xs) if x == r.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_column_profile_against_plain_counts(spark):
    con = duckdb.connect()
    path = f"{sf()}/hotel_bookings.parquet"
    cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
    got = {r.column_name: r for r in hotels.column_profile(spark, sf()).collect()}
    assert list(got) == cols
    rows = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    for i, c in enumerate(cols):
        nulls, distinct = con.execute(f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM '{path}'").fetchone()
        r = got[c]
        assert (r.position, r.rows, r.nulls, r.distinct_values) == (i + 1, rows, nulls, distinct)
    assert got["adr"].max_value == str(con.execute(f"SELECT max(adr) FROM '{path}'").fetchone()[0])
    assert got["is_canceled"].min_value == "false"
    assert got["arrival_date"].min_value == str(con.execute(f"SELECT min(arrival_date) FROM '{path}'").fetchone()[0])


def test_anomaly_bands_from_five_preceding_slices(spark):
    out = activity.metric_anomaly_alerts(spark, sf("sf0.001"))
    rows = sorted(out.where(F.col("metric") == "views").collect(), key=lambda r: r.slice_start)
    for i, r in enumerate(rows):
        hist = [x.value for x in rows[max(0, i - 5):i] if x.value is not None]
        if len(hist) < 5:
            assert r.lower is None and r.upper is None and r.is_alert is False
            continue
        q1, q3 = float(np.percentile(hist, 25)), float(np.percentile(hist, 75))
        assert r.lower == pytest.approx(q1 - 3 * (q3 - q1)) and r.upper == pytest.approx(q3 + 3 * (q3 - q1))
        assert r.is_alert == (r.value < r.lower or r.value > r.upper)


def test_cancellation_model_quality(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from quarry.plans.inputs import current_bookings, load
    scored = models.cancellation_model(spark, sf())
    truth = current_bookings(load(spark, sf(), "hotel_bookings")).select(
        "booking_id", F.col("is_canceled").cast("double").alias("label"), "arrival_date")
    joined = scored.join(truth, "booking_id")
    assert joined.count() == truth.where(F.col("arrival_date") >= "2026-01-01").count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(joined)
    mean_p, share = joined.agg(F.avg("p_cancel"), F.avg("label")).first()
    assert auc >= 0.70
    assert abs(mean_p - share) <= 0.05


def test_recommendations_are_unseen_and_complete(spark):
    recs = models.post_recommendations(spark, sf("sf0.001"), k=5)
    seen = set(duck_rows(f"SELECT DISTINCT user_id, post_id FROM '{sf('sf0.001')}/feed_actions.parquet' "
                         "WHERE lower(trim(action)) IN ('view','like')"))
    posts = {r[0] for r in duck_rows(f"SELECT post_id FROM '{sf('sf0.001')}/posts.parquet'")}
    got = recs.collect()
    assert not [r for r in got if (r.user_id, r.post_id) in seen]
    per_user = Counter(r.user_id for r in got)
    users = {u for u, _ in seen}
    engaged = {p for _, p in seen if p in posts}
    for u in users:
        unseen = len(engaged - {p for uu, p in seen if uu == u})
        assert per_user.get(u, 0) == min(5, unseen)
