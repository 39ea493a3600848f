from quarry.plans.activity import _activity, audience_sketches
from quarry.functions.timecols import utc_date
from tests.conftest import data_root


def test_every_period_is_within_five_percent(spark, scratch_dir):
    path = f"{data_root()}/sf0.01"
    seen = {}
    for r in _activity(spark, path).select("user_id", utc_date("ts").alias("day")).distinct().collect():
        seen.setdefault(r.day, set()).add(r.user_id)
    days = sorted(seen)
    got = {(r.start_date, r.end_date): r.approx_users for r in audience_sketches(spark, path, out_dir=scratch_dir).collect()}
    assert len(got) == len(days) * (len(days) + 1) // 2
    for i, start in enumerate(days):
        users = set()
        for end in days[i:]:
            users |= seen[end]
            assert abs(got[start, end] - len(users)) <= 0.05 * len(users)
    again = {(r.start_date, r.end_date): r.approx_users for r in audience_sketches(spark, path, days=days[3:4], out_dir=scratch_dir).collect()}
    assert again == got, "one day again leaves the other days as they were"
