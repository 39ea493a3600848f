"""Ingest jobs on hand-made raw rows: quarantine reasons, de-duplication, re-runs."""

from decimal import Decimal

from quarry.plans import ingest
from tests.tables import ts, write_tables


def line(order, no, **kw):
    row = {"order_id": order, "line_no": no, "customer_id": 7, "ordered_at": ts("2026-03-31 23:30:00"),
           "status": "delivered", "product_id": 100, "brand": "B", "quantity": 2,
           "unit_price": Decimal("10.00"), "discount": Decimal("0.25"), "promised_on": None, "delivered_at": None}
    row.update(kw)
    return row


def test_purchase_lines_quarantine_first_failing_reason(spark, scratch_dir):
    rows = [line(1, 1), line(1, 1),                                  # exact repeat: one clean row
            line(1, 2, customer_id=None),                            # guest order: valid
            line(2, 1, product_id=None, status="lost"),              # null key wins over bad status
            line(3, 1, status="Delivered"),                          # status compared exactly
            line(4, 1, quantity=0, unit_price=Decimal("-1.00")),     # quantity is checked before price
            line(5, 1, unit_price=Decimal("-1.00")),
            line(6, 1, discount=Decimal("1.50"))]
    d = write_tables(spark, scratch_dir, {"purchase_lines": rows})
    out = ingest.purchase_lines_ingest(spark, d, out_dir=f"{scratch_dir}/out")
    got = sorted((r.order_id, r.line_no, float(r.line_revenue), r.order_month.isoformat()) for r in out.collect())
    assert got == [(1, 1, 15.0, "2026-03-01"), (1, 2, 15.0, "2026-03-01")]
    q = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    reasons = sorted((r.order_id, r.reason) for r in q.collect())
    assert reasons == [(2, "null_key"), (3, "bad_status"), (4, "bad_quantity"), (5, "bad_price"), (6, "bad_discount")]
    again = ingest.purchase_lines_ingest(spark, d, out_dir=f"{scratch_dir}/out")
    assert again.count() == 2


def test_feed_ingest_normalises_and_quarantines(spark, scratch_dir):
    def f(user, action, when="2026-03-01 10:00:00"):
        return {"user_id": user, "post_id": 1, "action": action, "ts": ts(when), "received_at": ts(when),
                "os": "iOS", "app_version": "1"}
    rows = [f(1, "view"), f(1, " View"), f(1, "like"), f(None, "view"), f(2, "repost"), f(3, None)]
    d = write_tables(spark, scratch_dir, {"feed_actions": rows})
    out = ingest.feed_actions_ingest(spark, d, out_dir=f"{scratch_dir}/out")
    assert sorted((r.user_id, r.action) for r in out.collect()) == [(1, "like"), (1, "view")]
    q = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert sorted(r.reason for r in q.collect()) == ["bad_action", "bad_action", "null_key"]


def test_app_users_keep_latest_profile(spark, scratch_dir):
    rows = [{"user_id": 1, "signup_at": ts("2026-01-01 00:00:00"), "country": " Russia ", "os": "IOS ", "age": 133,
             "source": "ads", "exp_group": 1},
            {"user_id": 1, "signup_at": ts("2026-01-02 00:00:00"), "country": "finland", "os": "android", "age": 30,
             "source": "ads", "exp_group": 1},
            {"user_id": 2, "signup_at": ts("2026-01-02 00:00:00"), "country": " Russia ", "os": "IOS ", "age": 0,
             "source": "organic", "exp_group": 0},
            {"user_id": None, "signup_at": ts("2026-01-02 00:00:00"), "country": "x", "os": "y", "source": "ads",
             "exp_group": 0}]
    d = write_tables(spark, scratch_dir, {"app_users": rows})
    got = {r.user_id: r for r in ingest.app_users_ingest(spark, d, out_dir=f"{scratch_dir}/out").collect()}
    assert set(got) == {1, 2}
    assert (got[1].country, got[1].os, got[1].age, got[1].age_valid) == ("finland", "android", 30, True)
    assert (got[2].country, got[2].os, got[2].age, got[2].age_valid) == ("russia", "ios", None, False)
