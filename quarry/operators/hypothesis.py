"""Two-arm hypothesis tests as aggregations.

Each test reduces its units to one row of per-arm moments in a single
aggregate (partial on the map side), then derives the statistic with column
arithmetic.  Only that row reaches the p-value UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import normal_p_two_sided, student_p_two_sided
from quarry.operators.prefix import prefix_sums

CONTROL, TREATMENT = "control", "treatment"


def _in_arm(arm_col: str, arm: str, value: Column) -> Column:
    return F.when(F.col(arm_col) == F.lit(arm), value)


def arm_moments(units: DataFrame, value: Column, arm_col: str = "variant",
                arms=(CONTROL, TREATMENT), suffixes=("c", "t")) -> DataFrame:
    """One row: n_, mean_ and var_ (sample) of ``value`` per arm."""
    aggs = []
    for arm, sfx in zip(arms, suffixes):
        v = _in_arm(arm_col, arm, value.cast("double"))
        aggs += [F.count(v).alias(f"n_{sfx}"), F.avg(v).alias(f"mean_{sfx}"),
                 F.var_samp(v).alias(f"var_{sfx}")]
    return units.agg(*aggs)


def welch(n_c: Column, m_c: Column, s2_c: Column, n_t: Column, m_t: Column, s2_t: Column) -> dict:
    """Welch's t, Welch-Satterthwaite df and the two-sided p-value.

    NULL when an arm has fewer than two units or the standard error is 0.
    """
    v_c, v_t = s2_c / n_c, s2_t / n_t
    ok = (n_c >= 2) & (n_t >= 2) & ((v_c + v_t) > 0)
    diff = m_t - m_c
    t = F.when(ok, diff / F.sqrt(v_c + v_t))
    df = F.when(ok, (v_c + v_t) * (v_c + v_t)
                / (v_c * v_c / (n_c - 1) + v_t * v_t / (n_t - 1)))
    return {"diff": diff, "t_stat": t, "df": df, "p_value": student_p_two_sided(t, df)}


def welch_test(units: DataFrame, value: Column, arm_col: str = "variant",
               arms=(CONTROL, TREATMENT)) -> DataFrame:
    """n, mean, variance per arm and Welch's test of treatment minus control."""
    m = arm_moments(units, value, arm_col, arms)
    w = welch(F.col("n_c"), F.col("mean_c"), F.col("var_c"),
              F.col("n_t"), F.col("mean_t"), F.col("var_t"))
    return m.select(
        F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
        F.col("mean_c").alias("mean_control"), F.col("mean_t").alias("mean_treatment"),
        F.col("var_c").alias("var_control"), F.col("var_t").alias("var_treatment"),
        w["diff"].alias("diff"), w["t_stat"].alias("t_stat"), w["df"].alias("df"),
    ).withColumn("p_value", student_p_two_sided("t_stat", "df"))


def two_proportion(n_c: Column, x_c: Column, n_t: Column, x_t: Column) -> dict:
    """Pooled two-proportion z-test and the unpooled 95% interval."""
    r_c = F.try_divide(x_c.cast("double"), n_c.cast("double"))
    r_t = F.try_divide(x_t.cast("double"), n_t.cast("double"))
    diff = r_t - r_c
    pooled = F.try_divide((x_c + x_t).cast("double"), (n_c + n_t).cast("double"))
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n_c + F.lit(1.0) / n_t))
    ok = (n_c >= 2) & (n_t >= 2)
    z = F.when(ok & (se > 0), diff / se)
    se_u = F.sqrt(r_c * (1 - r_c) / n_c + r_t * (1 - r_t) / n_t)
    ci_ok = ok & (se_u > 0)
    return {"rate_c": r_c, "rate_t": r_t, "diff": diff, "z": z,
            "rel_lift": F.try_divide(diff, F.when(r_c != 0, r_c)),
            "ci_low": F.when(ci_ok, diff - F.lit(1.959964) * se_u),
            "ci_high": F.when(ci_ok, diff + F.lit(1.959964) * se_u)}


def rank_sum(units: DataFrame, value: Column, arm_col: str = "variant",
             arms=(CONTROL, TREATMENT)) -> DataFrame:
    """Mann-Whitney U of treatment against control with tie correction.

    Units collapse to one row per distinct value with the count of each arm;
    a distributed prefix sum gives the control units below each value.
    ``z`` and ``p_value`` are NULL when an arm is empty or the variance is 0.
    """
    c_arm, t_arm = arms
    per_value = (units.select(value.cast("double").alias("_v"), F.col(arm_col).alias("_arm"))
                 .groupBy("_v")
                 .agg(F.count_if(F.col("_arm") == c_arm).cast("double").alias("_c"),
                      F.count_if(F.col("_arm") == t_arm).cast("double").alias("_t")))
    ranked = prefix_sums(per_value, "_v", ["_c"])
    k = F.col("_c") + F.col("_t")
    agg = ranked.agg(
        F.sum("_c").alias("_nc"), F.sum("_t").alias("_nt"),
        F.sum(F.col("_t") * (F.col("_c_before") + F.col("_c") / 2)).alias("u_stat"),
        F.sum(k * k * k - k).alias("_ties"))
    n_c, n_t = F.coalesce(F.col("_nc"), F.lit(0.0)), F.coalesce(F.col("_nt"), F.lit(0.0))
    big_n = n_c + n_t
    var = F.when((n_c > 0) & (n_t > 0),
                 n_c * n_t / 12 * (big_n + 1 - F.try_divide(F.col("_ties"), big_n * (big_n - 1))))
    var = F.when((n_c > 0) & (n_t > 0) & (big_n > 1), var)
    z = F.when(var > 0, (F.col("u_stat") - n_c * n_t / 2) / F.sqrt(var))
    return agg.select(
        n_c.cast("bigint").alias("n_control"), n_t.cast("bigint").alias("n_treatment"),
        F.coalesce("u_stat", F.lit(0.0)).alias("u_stat"),
        var.alias("variance"), z.alias("z"),
    ).withColumn("p_value", normal_p_two_sided("z"))


def ratio_delta(units: DataFrame, num: Column, den: Column, arm_col: str = "variant",
                arms=(CONTROL, TREATMENT)) -> DataFrame:
    """Delta-method z-test of a ratio of sums, the user being the unit."""
    aggs = []
    for arm, sfx in zip(arms, ("c", "t")):
        y = _in_arm(arm_col, arm, num.cast("double"))
        x = _in_arm(arm_col, arm, den.cast("double"))
        aggs += [F.count(x).alias(f"n_{sfx}"), F.sum(y).alias(f"sy_{sfx}"), F.sum(x).alias(f"sx_{sfx}"),
                 F.avg(x).alias(f"mx_{sfx}"), F.var_samp(y).alias(f"vy_{sfx}"),
                 F.var_samp(x).alias(f"vx_{sfx}"), F.covar_samp(y, x).alias(f"cxy_{sfx}")]
    m = units.agg(*aggs)
    cols = {}
    for sfx in ("c", "t"):
        r = F.try_divide(F.col(f"sy_{sfx}"), F.when(F.col(f"sx_{sfx}") != 0, F.col(f"sx_{sfx}")))
        var = F.try_divide(F.col(f"vy_{sfx}") - 2 * r * F.col(f"cxy_{sfx}") + r * r * F.col(f"vx_{sfx}"),
                           F.col(f"n_{sfx}") * F.col(f"mx_{sfx}") * F.col(f"mx_{sfx}"))
        cols[sfx] = (r, F.when(F.col(f"n_{sfx}") >= 2, var))
    (r_c, v_c), (r_t, v_t) = cols["c"], cols["t"]
    diff = r_t - r_c
    z = F.when((v_c + v_t) > 0, diff / F.sqrt(v_c + v_t))
    return m.select(F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    r_c.alias("ratio_control"), r_t.alias("ratio_treatment"),
                    diff.alias("diff"), z.alias("z")).withColumn("p_value", normal_p_two_sided("z"))


def holm(df: DataFrame, p_col: str = "p_value", out_col: str = "p_holm") -> DataFrame:
    """Holm's step-down adjustment across the rows of ``df``.

    ``df`` holds one row per tested segment (a handful of rows), so the
    ordered windows here run over a bounded table.
    """
    from pyspark.sql import Window
    tested = F.col(p_col).isNotNull()
    w_all = Window.partitionBy(tested)
    w_ord = Window.partitionBy(tested).orderBy(F.col(p_col).asc())
    w_run = w_ord.rowsBetween(Window.unboundedPreceding, 0)
    m = F.count(F.lit(1)).over(w_all)
    with_rank = df.withColumn("_j", F.row_number().over(w_ord)).withColumn("_m", m)
    scaled = (F.col("_m") - F.col("_j") + 1) * F.col(p_col)
    return (with_rank.withColumn(out_col, F.when(tested, F.least(F.lit(1.0), F.max(scaled).over(w_run))))
            .drop("_j", "_m"))
