"""Landing-page A/B test: cleaning, checks, per-user metrics and tests.

The unit is the user.  Arms are ``control`` and ``treatment``; effects are
treatment minus control; tests are two-sided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import salted_hash
from quarry.functions.stats import Z_80, Z_975, normal_p_two_sided, safe_div
from quarry.functions.text import json_object, json_text, norm
from quarry.functions.timecols import utc_date
from quarry.operators.bootstrap import bootstrap_summary, poisson_bootstrap
from quarry.operators.hypothesis import (CONTROL, TREATMENT, holm, rank_sum, ratio_delta, two_proportion,
                                         welch, welch_test)
from quarry.operators.paths import frequent_paths
from quarry.operators.sequential import always_valid_test
from quarry.plans.inputs import load
from quarry.session import materialize
from quarry.sources.sinks import output_dir, write_table

HORIZON_HOURS = 48


# -- assignment and cleaning -------------------------------------------------

def assign(df: DataFrame, id_col: str, salt: str) -> DataFrame:
    """control when md5_u32(salt:id) is even, else treatment."""
    h = salted_hash(salt, id_col)
    return df.select(F.col(id_col).alias("user_id"), h.alias("hash_value")).withColumn(
        "variant", F.when(F.col("hash_value") % 2 == 0, F.lit(CONTROL)).otherwise(F.lit(TREATMENT)))


def assign_variant(spark: SparkSession, data_dir: str, salt: str = "exp1") -> DataFrame:
    shoppers = load(spark, data_dir, "shoppers").select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    return assign(shoppers, "customer_id", salt)


def _kept(exposures: DataFrame) -> DataFrame:
    v = norm("grp")
    ok = ((v == CONTROL) & (F.col("landing_page") == "old_page")) | (
        (v == TREATMENT) & (F.col("landing_page") == "new_page"))
    return exposures.where(F.col("user_id").isNotNull() & ok).withColumn("variant", v)


def clean(exposures: DataFrame) -> DataFrame:
    """One exposure per user: known group with its page, users in both arms
    dropped, the earliest exposure kept (ties to the smallest device)."""
    per_user = _kept(exposures).groupBy("user_id").agg(
        F.countDistinct("variant").alias("_arms"), F.count(F.lit(1)).alias("exposures"),
        F.min_by(F.struct("variant", "exposed_at", "landing_page", "device"),
                 F.struct("exposed_at", "device")).alias("_first"))
    return per_user.where("_arms = 1").select(
        "user_id", F.col("_first.variant").alias("variant"), F.col("_first.exposed_at").alias("exposed_at"),
        F.col("_first.landing_page").alias("landing_page"), F.col("_first.device").alias("device"), "exposures")


def clean_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(load(spark, data_dir, "exposures"))


def exposure_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "exposures")
    v = norm("grp")
    known = v.isin(CONTROL, TREATMENT)
    totals = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("user_id").alias("raw_users"),
                     F.count_if(~known | v.isNull()).alias("bad_group"),
                     F.count_if(known & ~(((v == CONTROL) & F.col("landing_page").eqNullSafe("old_page"))
                                          | ((v == TREATMENT) & F.col("landing_page").eqNullSafe("new_page")))
                                ).alias("page_mismatch"))
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    kept_users = _kept(raw).distinct().groupBy("user_id").agg(
        F.countDistinct("variant").alias("arms"), F.count(F.lit(1)).alias("rows"))
    users = kept_users.agg(F.count(F.lit(1)).alias("kept_users"), F.count_if(F.col("arms") > 1).alias("both"),
                           F.count_if((F.col("arms") == 1) & (F.col("rows") > 1)).alias("repeat"))
    one = (totals.withColumn("distinct_rows", distinct_rows.scalar())
           .withColumn("kept_users", users.select("kept_users").scalar())
           .withColumn("both", users.select("both").scalar())
           .withColumn("repeat", users.select("repeat").scalar()))
    checks = [("raw_rows", F.col("raw_rows")), ("repeated_rows", F.col("raw_rows") - F.col("distinct_rows")),
              ("bad_group", F.col("bad_group")), ("page_mismatch", F.col("page_mismatch")),
              ("raw_users", F.col("raw_users")), ("kept_users", F.col("kept_users")),
              ("both_arms_users", F.col("both")), ("repeat_exposure_users", F.col("repeat")),
              ("clean_users", F.col("kept_users") - F.col("both"))]
    return one.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check"), c.cast("bigint").alias("value"))
                                          for n, c in checks])).alias("s")).select("s.check", "s.value")


def srm(clean_units: DataFrame, treatment_share: float = 0.5) -> DataFrame:
    counts = clean_units.agg(F.count_if(F.col("variant") == CONTROL).alias("n_control"),
                             F.count_if(F.col("variant") == TREATMENT).alias("n_treatment"))
    n = F.col("n_control") + F.col("n_treatment")
    e_t, e_c = n * treatment_share, n * (1 - treatment_share)
    chi = F.when(n > 0, (F.col("n_control") - e_c) ** 2 / e_c + (F.col("n_treatment") - e_t) ** 2 / e_t)
    out = counts.withColumn("chi_square", chi).withColumn("p_value", normal_p_two_sided(F.sqrt("chi_square")))
    return out.withColumn("srm_flag", F.col("p_value") < 0.001)


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return srm(clean_exposures(spark, data_dir))


# -- per-user metrics --------------------------------------------------------

def _window_events(units: DataFrame, events: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """Events of each unit inside [exposed_at, exposed_at + hours), once per event_id.

    The join shuffles events by user_id; de-duplicating on (user_id, event_id)
    and aggregating per user then reuse that partitioning.
    """
    e = events.select("event_id", "user_id", "ts", "event_type", "amount")
    u = units.select("user_id", "exposed_at")
    joined = e.join(u, "user_id").where(
        (F.col("ts") >= F.col("exposed_at"))
        & (F.col("ts") < F.col("exposed_at") + F.expr(f"make_dt_interval(0, {hours}, 0, 0)")))
    return joined.dropDuplicates(["user_id", "event_id"])


METRIC_COLUMNS = ["user_id", "variant", "exposed_at", "page_views", "clicks", "carts", "purchases", "revenue",
                  "converted"]


def metrics(units: DataFrame, events: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    ev = _window_events(units, events, hours)
    t = F.col("event_type")
    per = ev.groupBy("user_id").agg(
        F.count_if(t == "page_view").alias("page_views"), F.count_if(t == "click").alias("clicks"),
        F.count_if(t == "add_to_cart").alias("carts"), F.count_if(t == "purchase").alias("purchases"),
        F.sum(F.when(t == "purchase", F.coalesce("amount", F.lit(0)))).alias("revenue"))
    out = units.select("user_id", "variant", "exposed_at").join(per, "user_id", "left")
    return out.select(
        "user_id", "variant", "exposed_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("page_views", "clicks", "carts", "purchases")],
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        (F.coalesce("purchases", F.lit(0)) > 0).alias("converted"))


def _units(spark, data_dir) -> DataFrame:
    return metrics(clean_exposures(spark, data_dir), load(spark, data_dir, "site_events"))


def unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _units(spark, data_dir)


# -- tests -------------------------------------------------------------------

def conversion(units: DataFrame, arm_col: str = "variant", arms=(CONTROL, TREATMENT)) -> DataFrame:
    c, t = arms
    counts = units.agg(F.count_if(F.col(arm_col) == c).alias("n_control"),
                       F.count_if(F.col(arm_col) == t).alias("n_treatment"),
                       F.count_if((F.col(arm_col) == c) & F.col("converted")).alias("conv_control"),
                       F.count_if((F.col(arm_col) == t) & F.col("converted")).alias("conv_treatment"))
    return with_z(counts)


def with_z(counts: DataFrame) -> DataFrame:
    s = two_proportion(F.col("n_control"), F.col("conv_control"), F.col("n_treatment"), F.col("conv_treatment"))
    return counts.select("*", s["rate_c"].alias("rate_control"), s["rate_t"].alias("rate_treatment"),
                         s["diff"].alias("diff"), s["rel_lift"].alias("rel_lift"), s["z"].alias("z"),
                         s["ci_low"].alias("ci_low"), s["ci_high"].alias("ci_high")
                         ).withColumn("p_value", normal_p_two_sided("z"))


def conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion(_units(spark, data_dir)).select(
        "n_control", "n_treatment", "conv_control", "conv_treatment", "rate_control", "rate_treatment", "diff",
        "rel_lift", "z", "p_value", "ci_low", "ci_high")


def revenue_mean_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return welch_test(_units(spark, data_dir), F.col("revenue"))


def revenue_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of revenue per user; every statistic is NULL when an arm is empty or all values are equal."""
    test = rank_sum(_units(spark, data_dir), F.col("revenue"))
    return test.select(*(F.when(F.col("variance") > 0, F.col(c)).alias(c) if c in ("u_stat", "variance") else c for c in test.columns))


def ctr_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_delta(_units(spark, data_dir), F.col("clicks"), F.col("page_views"))


def bootstrap_revenue_diff(spark: SparkSession, data_dir: str, reps: int = 200, salt: str = "boot") -> DataFrame:
    units = _units(spark, data_dir)
    per_rep = poisson_bootstrap(units, F.col("revenue"), salt, reps)
    m = units.agg((F.avg(F.when(F.col("variant") == TREATMENT, F.col("revenue").cast("double")))
                   - F.avg(F.when(F.col("variant") == CONTROL, F.col("revenue").cast("double"))))).scalar()
    return bootstrap_summary(per_rep, m).select("reps_used", "observed_diff", "ci_low", "ci_high")


def aa_check(spark: SparkSession, data_dir: str, splits: int = 200, alpha: float = 0.05) -> DataFrame:
    """How often the conversion z-test rejects when real users are re-split
    at random with salts aa0, aa1, ..."""
    units = _units(spark, data_dir).select("user_id", "converted")
    fanned = units.select("user_id", "converted", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"))
    h = F.conv(F.substring(F.md5(F.concat(F.lit("aa"), F.col("split").cast("string"), F.lit(":"),
                                          F.col("user_id").cast("string"))), 1, 8), 16, 10).cast("bigint")
    arm = F.when(h % 2 == 0, "A").otherwise("B")
    fanned = fanned.withColumn("_arm", arm)
    per = fanned.groupBy("split").agg(
        F.count_if(F.col("_arm") == "A").alias("n_control"), F.count_if(F.col("_arm") == "B").alias("n_treatment"),
        F.count_if((F.col("_arm") == "A") & F.col("converted")).alias("conv_control"),
        F.count_if((F.col("_arm") == "B") & F.col("converted")).alias("conv_treatment"))
    tested = with_z(per).where(F.col("z").isNotNull())
    return tested.agg(F.count(F.lit(1)).alias("splits_used"),
                      F.count_if(F.col("p_value") < alpha).alias("rejections")).withColumn(
        "false_positive_rate", safe_div("rejections", "splits_used"))


def completed_units(units: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """Units with ``look_at``, the first whole hour at which their outcome is complete."""
    end = F.unix_micros("exposed_at") + hours * 3_600_000_000
    return units.withColumn("look_at", F.timestamp_micros((F.ceil(end / F.lit(3_600_000_000)) * 3_600_000_000).cast("long")))


def site_test_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour, whether the test of conversion may stop.

    Users count once their 48 hours are over.
    """
    return always_valid_test(completed_units(_units(spark, data_dir)))


def cumulative_conversion(spark: SparkSession, data_dir: str, hours: int = HORIZON_HOURS) -> DataFrame:
    units = clean_exposures(spark, data_dir)
    ev = load(spark, data_dir, "site_events").where(F.col("event_type") == "purchase").select("user_id", "ts")
    first = (ev.join(units.select("user_id", "exposed_at"), "user_id").where(F.col("ts") >= F.col("exposed_at"))
             .groupBy("user_id").agg(F.min("ts").alias("first_ts"), F.first("exposed_at").alias("exposed_at")))
    # The first whole hour n with first purchase < exposed_at + n hours.
    delta = F.unix_micros("first_ts") - F.unix_micros("exposed_at")
    first = first.withColumn("hour", (F.floor(delta / F.lit(3_600_000_000)) + 1).cast("int"))
    tagged = units.select("user_id", "variant").join(first.select("user_id", "hour"), "user_id", "left")
    per_hour = tagged.groupBy("variant").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(F.col("hour") <= n).alias(f"h{n}") for n in range(1, hours + 1)])
    stack = ", ".join(f"{n}, h{n}" for n in range(1, hours + 1))
    return per_hour.selectExpr("variant", "users", f"stack({hours}, {stack}) as (hour, converted)").select(
        "variant", F.col("hour").cast("int"), "users", F.col("converted").cast("bigint"),
        safe_div("converted", "users").alias("share"))


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    units = _units(spark, data_dir)
    shoppers = load(spark, data_dir, "shoppers").select(F.col("customer_id").alias("user_id"), "country") \
        .where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"])
    seg = units.join(shoppers, "user_id", "left")
    counts = seg.groupBy("country").agg(
        F.count_if(F.col("variant") == CONTROL).alias("n_control"),
        F.count_if(F.col("variant") == TREATMENT).alias("n_treatment"),
        F.count_if((F.col("variant") == CONTROL) & F.col("converted")).alias("conv_control"),
        F.count_if((F.col("variant") == TREATMENT) & F.col("converted")).alias("conv_treatment"))
    tested = with_z(counts)
    return holm(tested).select("country", "n_control", "n_treatment", "rate_control", "rate_treatment", "diff",
                               "z", "p_value", "p_holm")


LIFTS = (0.01, 0.02, 0.05, 0.10)


def sample_sizes(values: DataFrame, lifts=LIFTS, alpha_z: float = Z_975, power_z: float = Z_80) -> DataFrame:
    """Users per arm to detect each relative lift of each metric.

    ``values`` holds (metric, value) of control units; per metric
    n = ceil(2 (z_alpha + z_power)^2 var / (lift * mean)^2), NULL when the mean
    is 0 or there are fewer than two units.
    """
    m = values.groupBy("metric").agg(F.count("value").alias("n"), F.avg("value").alias("control_mean"),
                                     F.var_samp("value").alias("control_var"))
    k = 2 * (alpha_z + power_z) ** 2
    rows = m.select("*", F.explode(F.array(*[F.lit(float(x)) for x in lifts])).alias("lift"))
    size = F.when((F.col("n") >= 2) & (F.col("control_mean") != 0),
                  F.ceil(F.lit(k) * F.col("control_var") / (F.col("lift") * F.col("control_mean")) ** 2))
    return rows.select("metric", "lift", "control_mean", "control_var", size.cast("bigint").alias("users_per_arm"))


def required_sample_size(spark: SparkSession, data_dir: str, lifts=LIFTS) -> DataFrame:
    ctl = _units(spark, data_dir).where(F.col("variant") == CONTROL)
    values = ctl.select(F.explode(F.array(
        F.struct(F.lit("conversion").alias("metric"),
                 F.when(F.col("converted"), 1.0).otherwise(0.0).alias("value")),
        F.struct(F.lit("revenue").alias("metric"), F.col("revenue").cast("double").alias("value")))).alias("s"))
    # A NULL value per metric changes no statistic, but keeps the metric in the report when there are no control users.
    metrics = spark.range(1).select(F.explode(F.array(F.lit("conversion"), F.lit("revenue"))).alias("metric"), F.lit(None).cast("double").alias("value"))
    return sample_sizes(values.select("s.metric", "s.value").unionByName(metrics), lifts)


FUNNEL = ("page_view", "add_to_cart", "purchase")


def site_funnel(spark: SparkSession, data_dir: str, steps=FUNNEL, hours: int = HORIZON_HOURS) -> DataFrame:
    """Users reaching each step in order: a step is reached at the earliest
    event of its type strictly after the previous step, within the window."""
    units = clean_exposures(spark, data_dir)
    events = load(spark, data_dir, "site_events").where(F.col("event_type").isin(*steps))
    ev = _window_events(units, events, hours).select("user_id", "ts", "event_type")
    # One pass over each user's events in order; a range frame ends with all events of the same instant.
    so_far = Window.partitionBy("user_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for i, step in enumerate(steps, start=1):
        counts_now = F.col("event_type") == step
        if i > 1:
            counts_now &= F.col("ts") > F.col(f"t{i - 1}")
        ev = ev.withColumn(f"t{i}", F.min(F.when(counts_now, F.col("ts"))).over(so_far))
    times = [f"t{i}" for i in range(1, len(steps) + 1)]
    reached = units.select("user_id", "variant").join(ev.groupBy("user_id").agg(*(F.min(t).alias(t) for t in times)), "user_id", "left")
    counts = reached.groupBy("variant").agg(
        F.count(F.lit(1)).alias("s0"), *[F.count(f"t{i}").alias(f"s{i}") for i in range(1, len(steps) + 1)])
    names = ["exposed", *steps]
    items = []
    for i, name in enumerate(names):
        prev_c = F.col(f"s{i - 1}") if i > 0 else F.lit(None)
        items.append(F.struct(F.lit(i).alias("step_no"), F.lit(name).alias("step"), F.col(f"s{i}").alias("users"),
                              safe_div(F.col(f"s{i}"), prev_c).alias("rate_from_previous"),
                              safe_div(F.col(f"s{i}"), F.col("s0")).alias("rate_from_exposed")))
    return counts.select("variant", F.explode(F.array(*items)).alias("x")).select(
        "variant", F.col("x.step_no").cast("int").alias("step_no"), "x.step", F.col("x.users").cast("bigint").alias("users"),
        "x.rate_from_previous", "x.rate_from_exposed")


def cuped_revenue_test(spark: SparkSession, data_dir: str, pre_days: int = 14) -> DataFrame:
    units = _units(spark, data_dir)
    ev = load(spark, data_dir, "site_events").where(F.col("event_type") == "purchase")
    pre = (ev.select("event_id", "user_id", "ts", "amount").join(units.select("user_id", "exposed_at"), "user_id")
           .where((F.col("ts") >= F.col("exposed_at") - F.expr(f"make_dt_interval({pre_days}, 0, 0, 0)"))
                  & (F.col("ts") < F.col("exposed_at")))
           .dropDuplicates(["user_id", "event_id"])
           .groupBy("user_id").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("_x")))
    data = units.join(pre, "user_id", "left").select(
        "user_id", "variant", F.col("revenue").cast("double").alias("y"),
        F.coalesce(F.col("_x").cast("double"), F.lit(0.0)).alias("x"))
    stats = data.agg(F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"), F.avg("x").alias("mx"),
                     F.var_samp("y").alias("vy"))
    theta = stats.select(F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))).scalar()
    mean_x = stats.select("mx").scalar()
    adj = data.withColumn("adjusted", F.col("y") - theta * (F.col("x") - mean_x))
    t = welch_test(adj, F.col("adjusted"))
    vr = adj.agg(1 - F.try_divide(F.var_samp("adjusted"), F.var_samp("y"))).scalar()
    return t.select(theta.alias("theta"), "n_control", "n_treatment", "mean_control", "mean_treatment", "diff",
                    "t_stat", "df", "p_value", vr.alias("variance_reduction"))


READOUT_COLUMNS = ["metric", "n_control", "n_treatment", "mean_control", "mean_treatment", "diff", "rel_lift",
                   "test", "stat", "p_value", "significant", "srm_flag"]


def readout(units: DataFrame, srm_flag) -> DataFrame:
    parts = []
    conv = conversion(units).select(
        F.lit("conversion").alias("metric"), "n_control", "n_treatment", F.col("rate_control").alias("mean_control"),
        F.col("rate_treatment").alias("mean_treatment"), "diff", F.lit("z").alias("test"), F.col("z").alias("stat"),
        "p_value")
    parts.append(conv)
    for metric in ("revenue", "page_views", "clicks"):
        w = welch_test(units, F.col(metric)).select(
            F.lit(metric).alias("metric"), "n_control", "n_treatment", "mean_control", "mean_treatment", "diff",
            F.lit("welch").alias("test"), F.col("t_stat").alias("stat"), "p_value")
        parts.append(w)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "metric", "n_control", "n_treatment", "mean_control", "mean_treatment", "diff",
        F.try_divide(F.col("diff"), F.when(F.col("mean_control") != 0, F.col("mean_control"))).alias("rel_lift"),
        "test", "stat", "p_value", (F.col("p_value") < 0.05).alias("significant"), srm_flag.alias("srm_flag"))


def experiment_readout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, check, measure, test; each stage is written as a table and the
    next stage reads the written table."""
    base = out_dir or output_dir(spark, "experiment_readout", data_dir)
    cleaned = clean_exposures(spark, data_dir)
    cleaned = write_table(cleaned, f"{base}/clean_exposures")
    check = srm(cleaned)
    check = write_table(check, f"{base}/sample_ratio_check")
    units = metrics(cleaned, load(spark, data_dir, "site_events"))
    units = write_table(units, f"{base}/unit_metrics")
    result = readout(units, F.coalesce(check.select("srm_flag").scalar(), F.lit(False)))
    return write_table(result, f"{base}/readout").select(*READOUT_COLUMNS)


GUARDRAIL_COLUMNS = ["metric", "n_control", "n_treatment", "mean_control", "mean_treatment", "diff", "rel_lift", "t_stat",
                     "df", "p_value", "harmed"]


def experiment_guardrails(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the new page costs page views or carts: a Welch test of each, written beside the readout."""
    units = materialize(_units(spark, data_dir))
    values = {"page_views": F.col("page_views"), "cart_rate": (F.col("carts") > 0).cast("int")}
    views, carts = (welch_test(units, value).withColumn("metric", F.lit(name)) for name, value in values.items())
    out = views.unionByName(carts)
    out = out.withColumn("rel_lift", F.try_divide("diff", "mean_control")).withColumn(
        "harmed", F.coalesce((F.col("diff") < 0) & (F.col("p_value") < 0.05), F.lit(False)))
    base = out_dir or output_dir(spark, "experiment_readout", data_dir)
    return write_table(out.select(*GUARDRAIL_COLUMNS), f"{base}/guardrails")


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and revenue by the referral source and campaign that last brought the buyer in.

    A touch is a page view with a source other than ``direct``.  A purchase goes
    to its user's latest earlier touch, or to ``direct``.  Windows hold one
    user's events of one day; a small table of days carries older touches on, so
    a user with very many events is not one task's work.
    """
    events = load(spark, data_dir, "site_events").where(F.col("event_id").isNotNull()).dropDuplicates(["event_id"])
    events = events.where(F.col("event_type").isin("page_view", "purchase"))
    props = json_object("props")
    events = events.select("event_id", "user_id", "event_type", "amount", F.unix_micros("ts").alias("at"), utc_date("ts").alias("day"),
                           json_text(props, "ref").alias("ref"), json_text(props, "campaign").alias("campaign"))
    is_touch = (F.col("event_type") == "page_view") & (F.col("ref") != "direct") & F.col("user_id").isNotNull()
    events = events.withColumn("touch", F.when(is_touch, F.struct("at", "event_id", "ref", "campaign")))
    events = events.where((F.col("event_type") == "purchase") | F.col("touch").isNotNull())
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(F.max("touch").alias("touch")).select(
        "user_id", "day", F.max("touch").over(before).alias("older"))
    earlier = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    bought = events.withColumn("today", F.max("touch").over(earlier)).where(F.col("event_type") == "purchase")
    credit = F.coalesce("today", "older")
    out = bought.join(days, ["user_id", "day"], "left").select(
        "user_id", "amount", F.coalesce(credit["ref"], F.lit("direct")).alias("ref"), credit["campaign"].alias("campaign"))
    out = out.groupBy("ref", "campaign").agg(
        F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("buyers"),
        F.sum(F.coalesce("amount", F.lit(0))).cast("decimal(38,2)").alias("revenue"))
    # One row per source and campaign, so the total is taken over a small table.
    return out.withColumn("revenue_share", safe_div("revenue", F.sum("revenue").over(Window.partitionBy(F.lit(1)))))


def frequent_page_paths(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Page sequences that many visitors follow, and how many of them buy afterwards."""
    events = load(spark, data_dir, "site_events").where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "ts", "event_type", "page").dropDuplicates(["event_id"])
    views = events.where(F.col("event_type") == "page_view").select("user_id", "page", F.struct("ts", "event_id").alias("at"))
    found = frequent_paths(views, events.where(F.col("event_type") == "purchase").select("user_id", "ts"), min_share)
    return found.withColumnRenamed("reached", "buyers")
