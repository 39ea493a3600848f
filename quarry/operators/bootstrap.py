"""Poisson bootstrap of two-arm statistics.

Each unit gets a Poisson(1) weight per replicate from a salted md5 hash of
(salt, unit, replicate), so replicates are repeatable and need no random
state.  Units fan out by the number of replicates and are summed per
replicate straight away, map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import salted_hash
from quarry.functions.stats import poisson_weight
from quarry.operators.hypothesis import CONTROL, TREATMENT


def poisson_bootstrap(units: DataFrame, value: Column, salt: str, reps: int, ratio_den=None) -> DataFrame:
    """Per replicate and arm: weighted sums under Poisson(1) weights hashed
    from (salt, user, replicate).  Units fan out by ``reps`` and are summed
    straight away."""
    r = F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("rep")
    fanned = units.select("user_id", "variant", value.cast("double").alias("_y"),
                          (ratio_den.cast("double") if ratio_den is not None else F.lit(1.0)).alias("_x"), r)
    w = poisson_weight(salted_hash(salt, "user_id", "rep") / F.lit(4294967296.0))
    fanned = fanned.withColumn("_w", w)
    aggs = []
    for arm, sfx in ((CONTROL, "c"), (TREATMENT, "t")):
        inarm = F.col("variant") == arm
        aggs += [F.sum(F.when(inarm, F.col("_w") * F.col("_y"))).alias(f"wy_{sfx}"),
                 F.sum(F.when(inarm, F.col("_w") * F.col("_x"))).alias(f"wx_{sfx}")]
    return fanned.groupBy("rep").agg(*aggs)


def bootstrap_summary(per_rep: DataFrame, observed) -> DataFrame:
    """Replicates used, the observed difference, the 2.5th and 97.5th
    interpolated percentiles of the replicate differences of the weighted
    ratios, and the share of positive differences.  A replicate where an arm
    has zero total weight is dropped.  One row per replicate goes in, so
    the table is bounded by the replicate count."""
    diff = F.col("wy_t") / F.col("wx_t") - F.col("wy_c") / F.col("wx_c")
    ok = (F.col("wx_t") > 0) & (F.col("wx_c") > 0)
    used = per_rep.where(ok).select(diff.alias("d"))
    return used.agg(F.count(F.lit(1)).alias("reps_used"),
                    F.percentile("d", F.array(F.lit(0.025), F.lit(0.975))).alias("_ci"),
                    F.avg(F.when(F.col("d") > 0, 1.0).otherwise(0.0)).alias("share_positive")
                    ).select("reps_used", observed.alias("observed_diff"), F.col("_ci")[0].alias("ci_low"),
                             F.col("_ci")[1].alias("ci_high"), "share_positive")
