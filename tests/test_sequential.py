from pyspark.sql import functions as F

from quarry.operators.sequential import always_valid_test
from quarry.plans.site_test import completed_units, unit_metrics
from tests.conftest import data_root
from tests.tables import ts


def test_hourly_looks_at_equal_arms_rarely_stop(spark):
    units = completed_units(unit_metrics(spark, f"{data_root()}/sf0.01")).select("user_id", "look_at", "converted")
    splits = units.withColumn("split", F.explode(F.sequence(F.lit(1), F.lit(200))))
    dealt = splits.withColumn("variant", F.when(F.xxhash64("split", "user_id") % 2 == 0, "control").otherwise("treatment"))
    stopped = always_valid_test(dealt, ("split",)).groupBy("split").agg(F.bool_or("may_stop").alias("stopped")).collect()
    assert len(stopped) == 200 and sum(r.stopped for r in stopped) <= 10


def test_a_clear_effect_stops_and_stays_stopped(spark):
    rows = [(ts(f"2026-03-01 {h:02d}:00"), v, v == "treatment" and h != 5) for h in (1, 2, 3, 5, 8) for v in ("control", "treatment") for _ in range(20)]
    rows = [(ts("2026-03-01 00:00"), "control", False)] + rows
    got = sorted(always_valid_test(spark.createDataFrame(rows, "look_at timestamp, variant string, converted boolean")).collect())
    assert [r.n_control for r in got] == [1, 21, 41, 61, 61, 81, 81, 81, 101], "hours without new users have a look too"
    assert got[0].diff is None and got[0].p_value == 1 and not got[0].may_stop
    assert got[-1].may_stop and all(a.p_value >= b.p_value for a, b in zip(got, got[1:]))
    assert always_valid_test(spark.createDataFrame([], "look_at timestamp, variant string, converted boolean")).collect() == []
