from itertools import product

from quarry.operators.paths import frequent_paths
from quarry.plans.site_test import frequent_page_paths
from tests.conftest import data_root
from tests.tables import ts


def completed(history, path):
    """When a history first completes a path, or None."""
    rest = iter(history)
    at = None
    for page in path:
        at = next((t for t, p in rest if p == page), None)
        if at is None:
            return None
    return at


def brute_force(views, goals, min_share):
    histories = {}
    for user, page, at in sorted(views, key=lambda v: v[2]):
        histories.setdefault(user, []).append((at, page))
    out, size, longest = {}, 2, max(map(len, histories.values()), default=0)
    while size <= longest:
        for path in product(sorted({p for _, p, _ in views}), repeat=size):
            ends = {u: t for u, h in histories.items() if (t := completed(h, path))}
            if len(ends) / len(histories) >= min_share:
                out[path] = (len(ends), sum(any(g > t[0] for who, g in goals if who == u) for u, t in ends.items()))
        if not any(len(p) == size for p in out):
            break
        size += 1
    return out


def run(spark, views, goals, min_share):
    v = spark.createDataFrame(views, "user_id long, page string, at struct<ts: timestamp, id: long>")
    return {tuple(r.path): (r.users, r.reached) for r in frequent_paths(v, spark.createDataFrame(goals, "user_id long, ts timestamp"), min_share).collect()}


def test_equals_trying_all_paths(spark):
    rows = {1: "abcab", 2: "aabb", 3: "cab", 4: "b", 5: "abca"}
    views = [(u, p, (ts(f"2026-03-0{1 + i // 2} 10:00"), i)) for u, pages in rows.items() for i, p in enumerate(pages)]
    goals = [(1, ts("2026-03-02 10:00")), (2, ts("2026-03-09")), (3, ts("2026-03-01 09:00")), (9, ts("2026-03-09"))]
    for share in (0.2, 0.4, 0.6):
        want = brute_force(views, goals, share)
        assert run(spark, views, goals, share) == want and want
    assert run(spark, [], goals, 0.1) == {} == run(spark, views[-1:], [], 1.0)


def test_site_paths(spark):
    got = {tuple(r.path): r for r in frequent_page_paths(spark, f"{data_root()}/odd").collect()}
    assert got and all(r.share >= 0.05 and 0 <= r.buyers <= r.users and len(p) >= 2 for p, r in got.items())
    for path, r in got.items():
        shorter = [path[:i] + path[i + 1:] for i in range(len(path))] if len(path) > 2 else []
        assert all(got[s].users >= r.users for s in shorter)
