import datetime as dt
from decimal import Decimal

import pytest

from quarry.plans.forecasts import active_users_forecast, customer_value_forecast, seasonal_forecast
from tests.conftest import data_root
from tests.oracle import duck
from tests.tables import ts, write_tables

HOURLY = """select date_trunc('hour', ts) as hour, count(distinct user_id) from
    (select user_id, ts from feed_actions where lower(trim(action)) in ('view', 'like') union all select user_id, ts from messages)
    group by 1"""
SPENT = """select customer_id, sum(quantity * unit_price * (1 - discount))::double from
    (select distinct * from purchase_lines where status <> 'canceled')
    where ordered_at >= '2026-01-31 00:00:00+00' and ordered_at < '2026-05-01 00:00:00+00' group by 1"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_active_users_beat_the_week_before(spark, scale):
    path = f"{data_root()}/{scale}"
    got = {r.hour.astimezone(dt.timezone.utc): r.forecast for r in active_users_forecast(spark, path).collect()}
    start = dt.datetime(2026, 4, 24, tzinfo=dt.timezone.utc)
    assert sorted(got) == [start + dt.timedelta(hours=h) for h in range(168)]
    real = {h.astimezone(dt.timezone.utc): n for h, n in duck(path).execute(HOURLY).fetchall()}
    week = dt.timedelta(days=7)
    error = sum((v - real.get(h, 0)) ** 2 for h, v in got.items())
    assert min(got.values()) >= 0 and error <= 0.8 * sum((real.get(h - week, 0) - real.get(h, 0)) ** 2 for h in got)


def test_seasonal_forecast_continues_a_pattern(spark):
    start = dt.datetime(2026, 4, 24, tzinfo=dt.timezone.utc)

    def value(hour):  # a daily and a weekly cycle that grow by a tenth of the first week every week
        back = (hour - start) // dt.timedelta(hours=1)
        return (1 + hour.hour) * (1 + hour.weekday()) * (20 + 2 * (back // 168))

    hours = [start - dt.timedelta(hours=h) for h in range(1, 6 * 168 + 1)]
    table = spark.createDataFrame([(h, value(h)) for h in hours], "hour timestamp, value long")
    got = seasonal_forecast(table, start).collect()
    assert all(r.forecast == pytest.approx(value(r.hour.astimezone(dt.timezone.utc))) for r in got)
    assert [r.forecast for r in seasonal_forecast(table.limit(0), start).collect()] == [0.0] * 168
    one = seasonal_forecast(table.where("hour >= '2026-04-20'"), start).collect()
    assert sum(r.forecast for r in one) == pytest.approx(sum(value(h) for h in hours if h >= ts("2026-04-20")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_value_finds_the_best_shoppers(spark, scale):
    path = f"{data_root()}/{scale}"
    got = sorted((-r.expected_revenue, r.customer_id) for r in customer_value_forecast(spark, path).collect())
    con = duck(path)
    known = con.execute("select count(distinct customer_id) from shoppers where registered_at < '2026-01-31 00:00:00+00'").fetchone()[0]
    assert len(got) == len({c for _, c in got}) == known and got[-1][0] <= 0
    spent = dict(con.execute(SPENT).fetchall())
    real = [spent.get(c, 0) for _, c in got]
    assert sum(real[:len(got) // 5]) >= 0.6 * sum(real)
    assert abs(sum(-v for v, _ in got) / sum(real) - 1) <= 0.35


def line(customer, order, day, price):
    return {"order_id": order, "line_no": 1, "customer_id": customer, "ordered_at": ts(day), "status": "delivered", "product_id": 1, "quantity": 1,
            "unit_price": Decimal(price), "discount": Decimal(0), "promised_on": ts(day).date()}


def test_customer_value_knows_nothing_after_the_cutoff(spark, scratch_dir):
    shoppers = [{"customer_id": c, "registered_at": ts(day)} for c, day in
                ((1, "2025-01-01"), (2, "2025-01-01"), (3, "2026-01-30 23:59:59"), (4, "2026-01-31"))]
    early = [line(1, o, f"2025-{o:02d}-05", 50) for o in range(2, 12)] + [line(2, 20, "2025-03-01", 50), line(None, 21, "2025-03-01", 50)]
    late = [line(2, 30, "2026-01-31", 9000), line(3, 31, "2026-02-05", 9000)]
    answers = []
    for name, lines in (("early", early), ("both", early + late + early[:1]), ("none", []), ("late", late)):
        write_tables(spark, f"{scratch_dir}/{name}", {"shoppers": shoppers, "purchase_lines": lines})
        answers.append({r.customer_id: r.expected_revenue for r in customer_value_forecast(spark, f"{scratch_dir}/{name}").collect()})
    assert answers[0] == pytest.approx(answers[1]) and set(answers[0]) == {1, 2, 3}
    assert answers[0][1] > answers[0][2] > 0
    assert answers[2] == answers[3] == {1: 0, 2: 0, 3: 0}
