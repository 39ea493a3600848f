"""A test of two conversion rates that may be looked at as often as one likes.

A fixed-size test rejects too often if it is repeated while data comes in.
Here the likelihood ratio of "there is an effect" (normal, with spread ``tau``)
to "there is none" is followed over time.  Without an effect it ever exceeds
1 / alpha with a chance of at most alpha, whenever one stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.hypothesis import CONTROL, TREATMENT

_ARMS = {"n_control": (CONTROL, False), "n_treatment": (TREATMENT, False), "conv_control": (CONTROL, True), "conv_treatment": (TREATMENT, True)}


def always_valid_test(entries: DataFrame, by: tuple[str, ...] = (), tau: float = 0.05, alpha: float = 0.05) -> DataFrame:
    """One row per hourly look: users and conversions so far, their difference and the p-value.

    ``entries`` has a row per user: ``variant``, ``look_at`` (the whole hour at
    which the user first counts) and ``converted``.  Columns in ``by`` keep
    several tests apart.
    """
    # Once users are counted, only a row per hour is left for each test.
    hourly = entries.groupBy(*by, "look_at").agg(*(
        F.count_if((F.col("variant") == arm) & (F.col("converted") if conv else F.lit(True))).alias(name) for name, (arm, conv) in _ARMS.items()))
    looks = hourly.groupBy(*by).agg(F.min("look_at").alias("first"), F.max("look_at").alias("last")).where(F.col("first").isNotNull()).select(
        *by, F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("look_at"))
    so_far = Window.partitionBy(*by).orderBy("look_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = looks.join(hourly, [*by, "look_at"], "left").select(
        *by, "look_at", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in _ARMS))
    n_c, n_t, c_c, c_t = (F.col(name) for name in _ARMS)
    both = (n_c > 0) & (n_t > 0)
    rate = (c_c + c_t) / (n_c + n_t)
    out = counts.withColumn("diff", F.when(both, c_t / n_t - c_c / n_c)).withColumn(
        "_v", F.when(both, rate * (1 - rate) * (1 / n_c + 1 / n_t)))
    v, effect = F.col("_v"), F.lit(tau**2)
    ratio = F.when(v > 0, F.sqrt(v / (v + effect)) * F.exp(effect * F.col("diff") ** 2 / (2 * v * (v + effect)))).otherwise(1.0)
    return out.withColumn("p_value", 1 / F.greatest(F.lit(1.0), F.max(ratio).over(so_far))).drop("_v").withColumn("may_stop", F.col("p_value") < alpha)
