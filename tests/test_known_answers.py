"""Statistics against small cases with published or hand-computed answers."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.hashing import salted_hash
from quarry.functions.stats import POISSON1_CDF, poisson_weight
from quarry.operators.hypothesis import holm, rank_sum, ratio_delta, welch_test
from quarry.plans.site_test import conversion, sample_sizes, srm


def arms(spark, control, treatment, col="x"):
    rows = [("control", float(v)) for v in control] + [("treatment", float(v)) for v in treatment]
    return spark.createDataFrame(rows, f"variant string, {col} double")


def test_salted_hash_and_split(spark):
    df = spark.createDataFrame([(0,), (3,)], "user_id bigint")
    got = {r[0]: r[1] for r in df.select("user_id", salted_hash("exp1", "user_id")).collect()}
    assert got == {0: 124065438, 3: 3550382789}
    assert got[0] % 2 == 0 and got[3] % 2 == 1


def test_sample_ratio_check(spark):
    units = spark.createDataFrame([("control",)] * 5200 + [("treatment",)] * 4800, "variant string")
    r = srm(units).first()
    assert r.chi_square == pytest.approx(16.0)
    assert r.p_value == pytest.approx(0.000063, abs=1e-6)
    assert r.srm_flag is True


def test_two_proportion_z(spark):
    rows = ([("control", i < 200) for i in range(1000)] + [("treatment", i < 250) for i in range(1000)])
    r = conversion(spark.createDataFrame(rows, "variant string, converted boolean")).first()
    assert r.z == pytest.approx(2.677398, abs=1e-6)
    assert r.p_value == pytest.approx(0.007420, abs=1e-6)
    assert r.ci_low == pytest.approx(0.013464, abs=1e-6)
    assert r.ci_high == pytest.approx(0.086536, abs=1e-6)


def test_two_proportion_swapped_arms(spark):
    rows = ([("control", i < 250) for i in range(1000)] + [("treatment", i < 200) for i in range(1000)])
    r = conversion(spark.createDataFrame(rows, "variant string, converted boolean")).first()
    assert r.z == pytest.approx(-2.677398, abs=1e-6)
    assert r.p_value == pytest.approx(0.007420, abs=1e-6)


def test_welch(spark):
    r = welch_test(arms(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), F.col("x")).first()
    assert r.t_stat == pytest.approx(1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)


def test_welch_degenerate_cases(spark):
    one = welch_test(arms(spark, [1.0], [2.0, 3.0]), F.col("x")).first()
    assert one.t_stat is None and one.p_value is None
    const = welch_test(arms(spark, [2, 2, 2], [2, 2]), F.col("x")).first()
    assert const.t_stat is None and const.p_value is None
    empty = welch_test(arms(spark, [], [1, 2]), F.col("x")).first()
    assert empty.n_control == 0 and empty.t_stat is None


def test_mann_whitney(spark):
    r = rank_sum(arms(spark, [0, 0, 1, 2], [0, 2, 3, 3]), F.col("x")).first()
    assert r.u_stat == pytest.approx(12.5)
    assert r.variance == pytest.approx(11.142857, abs=1e-6)
    assert r.z == pytest.approx(1.348076, abs=1e-6)
    assert r.p_value == pytest.approx(0.177634, abs=1e-6)


def test_mann_whitney_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    c = [rnd.randint(0, 30) for _ in range(300)]
    t = [rnd.randint(0, 32) for _ in range(280)]
    r = rank_sum(arms(spark, c, t), F.col("x")).first()
    u = sum((ci < ti) + 0.5 * (ci == ti) for ti in t for ci in c)
    assert r.u_stat == pytest.approx(u)
    n = len(c) + len(t)
    from collections import Counter
    ties = sum(k ** 3 - k for k in Counter(c + t).values())
    var = len(c) * len(t) / 12 * (n + 1 - ties / (n * (n - 1)))
    assert r.variance == pytest.approx(var)


def test_ratio_delta(spark):
    rows = [("control", 1.0, 4.0), ("control", 2.0, 5.0), ("control", 0.0, 3.0), ("control", 3.0, 8.0),
            ("treatment", 2.0, 4.0), ("treatment", 3.0, 5.0), ("treatment", 1.0, 3.0), ("treatment", 4.0, 8.0)]
    df = spark.createDataFrame(rows, "variant string, y double, x double")
    r = ratio_delta(df, F.col("y"), F.col("x")).first()
    assert r.ratio_control == pytest.approx(0.3)
    assert r.ratio_treatment == pytest.approx(0.5)
    assert r.z == pytest.approx(2.474358, abs=1e-6)


def test_holm(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None)], "seg string, p_value double")
    got = {r.seg: r.p_holm for r in holm(df).collect()}
    assert got["a"] == pytest.approx(0.03)
    assert got["b"] == pytest.approx(0.06)
    assert got["c"] == pytest.approx(0.06)
    assert got["d"] is None


def test_sample_size(spark):
    values = spark.createDataFrame([("revenue", float(v)) for v in [1, 2, 3, 4, 5]], "metric string, value double")
    r = sample_sizes(values, lifts=(0.1,)).first()
    assert r.users_per_arm == 437


def test_poisson_weights(spark):
    us = [i / 997 for i in range(997)] + [0.99999999]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r[0] for r in df.select(poisson_weight("u")).collect()]
    for u, w in zip(us, got):
        want = next((k for k, c in enumerate(POISSON1_CDF) if c > u), 12)
        assert w == want
    assert max(got) <= 12


def test_student_t_p_values(spark):
    from quarry.functions.stats import student_p_two_sided
    df = spark.createDataFrame([(1.897367, 5.882353), (0.0, 10.0), (2.0, 1e6), (None, 3.0)], "t double, df double")
    got = [r[0] for r in df.select(student_p_two_sided("t", "df")).collect()]
    assert got[0] == pytest.approx(0.107531, abs=1e-6)
    assert got[1] == pytest.approx(1.0)
    assert got[2] == pytest.approx(math.erfc(2.0 / math.sqrt(2)), abs=1e-5)
    assert got[3] is None
