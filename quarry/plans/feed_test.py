"""Feed experiment: experiment group 1 (control) against group 2 (treatment).

Units are users of the two groups with at least one valid view; their views
and likes come from valid, distinct feed rows over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import salted_hash
from quarry.functions.stats import safe_div
from quarry.operators.bootstrap import bootstrap_summary, poisson_bootstrap
from quarry.operators.hypothesis import CONTROL, TREATMENT, rank_sum, welch_test
from quarry.plans.inputs import app_user_dim, load, valid_feed
from quarry.session import materialize, shared_dir

GROUPS = {1: CONTROL, 2: TREATMENT}


def feed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    per_user = valid_feed(load(spark, data_dir, "feed_actions")).groupBy("user_id").agg(
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"))
    groups = app_user_dim(load(spark, data_dir, "app_users")).where(F.col("exp_group").isin(*GROUPS)).select(
        "user_id", F.when(F.col("exp_group") == 1, F.lit(CONTROL)).otherwise(F.lit(TREATMENT)).alias("variant"))
    return (per_user.where(F.col("views") > 0).join(groups, "user_id")
            .withColumn("ctr", F.col("likes") / F.col("views")))


def user_ctr_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return welch_test(feed_units(spark, data_dir), F.col("ctr")).select(
        "n_control", "n_treatment", "mean_control", "mean_treatment", "diff", "t_stat", "df", "p_value")


def user_ctr_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_sum(feed_units(spark, data_dir), F.col("ctr")).select(
        "n_control", "n_treatment", "u_stat", "z", "p_value")


def _global_ctr(units: DataFrame, arm: str):
    inarm = F.col("variant") == arm
    return units.agg(safe_div(F.sum(F.when(inarm, F.col("likes"))), F.sum(F.when(inarm, F.col("views"))))).scalar()


def smoothed_ctr_test(spark: SparkSession, data_dir: str, alpha: float = 5.0) -> DataFrame:
    units = feed_units(spark, data_dir)
    g_c, g_t = _global_ctr(units, CONTROL), _global_ctr(units, TREATMENT)
    own = F.when(F.col("variant") == CONTROL, g_c).otherwise(g_t)
    smoothed = units.withColumn("smoothed", (F.col("likes") + F.lit(alpha) * own) / (F.col("views") + F.lit(alpha)))
    return welch_test(smoothed, F.col("smoothed")).select(
        "n_control", "n_treatment", g_c.alias("global_ctr_control"), g_t.alias("global_ctr_treatment"),
        "mean_control", "mean_treatment", "diff", "t_stat", "df", "p_value")


def bucket_ctr_test(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    units = feed_units(spark, data_dir).withColumn("bucket", salted_hash("bucket", "user_id") % buckets)
    # "bucket:" + id: the salt and the id are joined by the colon.
    per = units.groupBy("variant", "bucket").agg(
        (F.sum("likes") / F.sum("views")).alias("bucket_ctr"))
    t = welch_test(per, F.col("bucket_ctr"))
    return t.select(F.col("n_control").alias("buckets_control"), F.col("n_treatment").alias("buckets_treatment"),
                    "mean_control", "mean_treatment", "diff", "t_stat", "df", "p_value")


def linearized_likes_test(spark: SparkSession, data_dir: str) -> DataFrame:
    units = feed_units(spark, data_dir)
    ctr_c = _global_ctr(units, CONTROL)
    lin = units.withColumn("linearised", F.col("likes") - ctr_c * F.col("views"))
    return welch_test(lin, F.col("linearised")).select(
        ctr_c.alias("ctr_control"), "n_control", "n_treatment", "mean_control", "mean_treatment", "diff", "t_stat",
        "df", "p_value")


def feed_ctr_bootstrap(spark: SparkSession, data_dir: str, reps: int = 1000, salt: str = "boot") -> DataFrame:
    # The units feed three aggregates; materialise them once in the shared folder.
    shared_dir(spark)
    units = materialize(feed_units(spark, data_dir))
    per_rep = poisson_bootstrap(units, F.col("likes"), salt, reps, ratio_den=F.col("views"))
    observed = _global_ctr(units, TREATMENT) - _global_ctr(units, CONTROL)
    return bootstrap_summary(per_rep, observed)
