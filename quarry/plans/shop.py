"""Online-shop reports over order lines: sales, loyalty, segments, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import safe_div
from quarry.functions.timecols import month_start, months_between_starts, utc_date
from quarry.operators.prefix import prefix_sums
from quarry.plans.inputs import line_revenue, load, shop_lines
from quarry.session import materialize, shared_dir
from quarry.sources.sinks import output_dir, write_table

AS_OF = "2026-04-30"


def _lines(spark, data_dir, distinct_rows=True) -> DataFrame:
    return shop_lines(load(spark, data_dir, "purchase_lines"), distinct_rows).withColumn(
        "order_date", utc_date("ordered_at")).withColumn("revenue", line_revenue())


def _shoppers(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "shoppers").where(F.col("customer_id").isNotNull()).dropDuplicates(["customer_id"])


MART_COLUMNS = ["customer_id", "country", "loyalty_tier", "first_order_date", "last_order_date", "orders",
                "lines", "items", "revenue", "is_repeat", "days_since_last", "is_lapsed"]


def customer_mart(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 180,
                  out_dir: str | None = None) -> DataFrame:
    """Per registered shopper, written as a table replacing the previous version."""
    asof = F.lit(as_of).cast("date")
    lines = _lines(spark, data_dir).where(F.col("order_date") <= asof)
    per = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("items"), F.sum("revenue").alias("revenue"))
    mart = _shoppers(spark, data_dir).select("customer_id", "country", "loyalty_tier").join(per, "customer_id", "left")
    mart = mart.select(
        "customer_id", "country", "loyalty_tier", "first_order_date", "last_order_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        (F.coalesce("orders", F.lit(0)) >= 2).alias("is_repeat"),
        F.datediff(asof, "last_order_date").cast("int").alias("days_since_last"),
        (F.col("last_order_date").isNull() | (F.col("last_order_date") < F.date_sub(asof, days - 1))).alias("is_lapsed"))
    path = out_dir or output_dir(spark, "customer_mart", data_dir)
    return write_table(mart, path).select(*MART_COLUMNS)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    out = lines.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("revenue"))).alias("_buyer_rev"))
    return out.select("month", "revenue", "orders", "buyers", safe_div("revenue", "orders").alias("revenue_per_order"),
                      safe_div("_buyer_rev", "buyers").alias("revenue_per_buyer"))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median whole days between a customer's consecutive orders.

    Orders are ordered per (customer, month) chunk, so a very frequent buyer
    never puts all of their orders into one window; the last order of the
    previous chunk comes from a small per-customer-month table.
    """
    lines = shop_lines(load(spark, data_dir, "purchase_lines"), distinct_rows=False).where(
        F.col("customer_id").isNotNull())
    orders = (lines.groupBy("customer_id", "order_id").agg(F.min("ordered_at").alias("t"))
              .withColumn("_day", utc_date("t")).withColumn("_chunk", month_start("_day")))
    chunks = orders.groupBy("customer_id", "_chunk").agg(
        F.max_by(F.col("_day"), F.struct("t", "order_id")).alias("_last_day"))
    w_c = Window.partitionBy("customer_id").orderBy("_chunk")
    chunks = chunks.select("customer_id", "_chunk", F.lag("_last_day").over(w_c).alias("_before"))
    w = Window.partitionBy("customer_id", "_chunk").orderBy("t", "order_id")
    prev = F.coalesce(F.lag("_day").over(w), F.col("_before"))
    gaps = orders.join(chunks, ["customer_id", "_chunk"]).withColumn("gap", F.datediff("_day", prev))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("gap").alias("mean_days"),
        F.percentile(F.col("gap").cast("double"), 0.5).alias("median_days"))


def survival_curve(durations: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate per value of ``by``, from rows of ``duration`` and ``ended`` (false: only followed until then)."""
    # One row for each value and duration is left.
    counts = durations.groupBy(by, "duration").agg(F.count_if("ended").alias("ended"), F.count("*").alias("n"))
    later = Window.partitionBy(by).orderBy(F.desc("duration"))
    rows = counts.withColumn("at_risk", F.sum("n").over(later)).where("ended > 0")
    left = F.col("at_risk") - F.col("ended")
    so_far = Window.partitionBy(by).orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("remaining", F.product(left / F.col("at_risk")).over(so_far))
    spread = F.sqrt(F.sum(F.when(left > 0, F.col("ended") / (F.col("at_risk").cast("double") * left))).over(so_far))
    return rows.withColumn("std_error", F.when(left > 0, F.col("remaining") * spread))


def repeat_purchase_curve(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per country, the share of first-time buyers who have not ordered again after so many days."""
    asof = F.lit(as_of).cast("date")
    lines = shop_lines(load(spark, data_dir, "purchase_lines"), distinct_rows=False).select("customer_id", "order_id", utc_date("ordered_at").alias("day"))
    orders = lines.where(F.col("customer_id").isNotNull() & (F.col("day") <= asof)).groupBy("customer_id", "order_id").agg(F.min("day").alias("day"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("day", "order_id"))
    # Only the first two orders of a customer leave their task.
    first_two = orders.withColumn("place", place).where("place <= 2").groupBy("customer_id").agg(
        F.min("day").alias("first"), F.max("day").alias("second"), (F.count("*") == 2).alias("ended"))
    durations = first_two.withColumn("duration", F.datediff(F.when(F.col("ended"), F.col("second")).otherwise(asof), "first"))
    curve = survival_curve(_shoppers(spark, data_dir).select("customer_id", "country").join(durations, "customer_id"), "country")
    return curve.select("country", F.col("duration").alias("day"), "at_risk", F.col("ended").alias("returned"),
                        F.col("remaining").alias("not_returned"), "std_error")


def brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("brand").isNotNull())
    per = lines.groupBy("customer_id", "brand").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("customer_id").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("brands"),
        F.min_by(F.struct(F.col("brand"), F.col("n")), F.struct((-F.col("n")).alias("k"), F.col("brand"))).alias("_top"),
    ).select("customer_id", "lines", "brands", F.col("_top.brand").alias("top_brand"),
             F.col("_top.n").alias("top_brand_lines"), safe_div(F.col("_top.n"), "lines").alias("top_brand_share"))


def _score(customers: DataFrame, col: str, total, name: str, edges: list[float]) -> DataFrame:
    """ceil(5 * customers at or below the value / all customers)."""
    per_value = customers.groupBy(col).agg(F.count(F.lit(1)).alias("_k"))
    cum = prefix_sums(per_value, col, ["_k"], reuse_input=False, edges=edges)
    scored = cum.select(col, F.ceil(F.lit(5) * (F.col("_k_before") + F.col("_k")) / total).cast("int").alias(name))
    return customers.join(scored, col)


def rfm_segments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    shared_dir(spark)
    lines = _lines(spark, data_dir).where(
        F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(as_of).cast("date")))
    cust = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    # Three ranked passes read this table: materialise it once in the shared folder.
    cust = materialize(cust)
    total = cust.agg(F.count(F.lit(1))).scalar()
    # Bucket edges for the three orderings in one pass; they only balance the work.
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = cust.select(F.unix_date("last_order_date").cast("double").alias("r"),
                       F.col("orders").cast("double").alias("f"), F.col("revenue").cast("double").alias("m"))
    e_r, e_f, e_m = keys.approxQuantile(["r", "f", "m"], [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))
    out = _score(cust, "last_order_date", total, "r_score", e_r)
    out = _score(out, "orders", total, "f_score", e_f)
    out = _score(out, "revenue", total, "m_score", e_m)
    return out.select("customer_id", "last_order_date", "orders", "revenue", "r_score", "f_score", "m_score",
                      F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                               F.col("m_score").cast("string")).alias("rfm"))


def abc_classes(spark: SparkSession, data_dir: str, cuts=(0.8, 0.95)) -> DataFrame:
    per = _lines(spark, data_dir).groupBy("product_id").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue")).withColumn("_one", F.lit(1))
    # The order lines are read once; the total and the ranks come from the stored products.
    per = materialize(per)
    total = per.agg(F.sum("revenue")).scalar()
    ranked = prefix_sums(per, "revenue", ["revenue", "_one"], descending=True, tiebreak=["product_id"], reuse_input=False)
    tot = total.cast("double")
    share = F.when(tot != 0, F.col("revenue").cast("double") / tot)
    before = F.when(tot != 0, F.col("revenue_before").cast("double") / tot)
    cls = (F.when(before.isNull(), "C").when(before < cuts[0], "A").when(before < cuts[1], "B").otherwise("C"))
    return ranked.select("product_id", (F.col("_one_before") + 1).cast("bigint").alias("rank"), "revenue",
                         share.alias("share"), before.alias("cum_share_before"), cls.alias("abc_class"))


def lapsed_customers(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 180) -> DataFrame:
    asof = F.lit(as_of).cast("date")
    lines = _lines(spark, data_dir, distinct_rows=False).where(
        F.col("customer_id").isNotNull() & (F.col("order_date") <= asof))
    last = lines.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    shoppers = _shoppers(spark, data_dir).select("customer_id")
    out = shoppers.join(last, "customer_id", "left").where(
        F.col("last_order_date").isNull() | (F.col("last_order_date") < F.date_sub(asof, days - 1)))
    return out.select("customer_id", "last_order_date",
                      F.datediff(asof, "last_order_date").cast("int").alias("days_since_last"))


def revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir).where(F.col("customer_id").isNotNull()).withColumn(
        "month", month_start("order_date"))
    per = lines.groupBy("customer_id", "month").agg(F.sum("revenue").alias("rev"))
    w = Window.partitionBy("customer_id")
    per = per.withColumn("cohort_month", F.min("month").over(w)).withColumn(
        "month_n", months_between_starts(F.col("month"), F.col("cohort_month")))
    cells = per.groupBy("cohort_month", "month_n").agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("rev").cast("decimal(38,4)").alias("revenue"))
    sizes = cells.where("month_n = 0").select("cohort_month", F.col("active_buyers").alias("cohort_buyers"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "month_n", "cohort_buyers", "active_buyers", "revenue",
        safe_div("active_buyers", "cohort_buyers").alias("retention"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association measures of product pairs bought in one order.

    The self-join is on order_id, so pairs are only formed inside one basket
    (at most 40 lines by the table's promise).
    """
    baskets = shop_lines(load(spark, data_dir, "purchase_lines"), distinct_rows=False).select(
        "order_id", "product_id").distinct()
    n_baskets = baskets.agg(F.countDistinct("order_id")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    a, b = baskets.alias("a"), baskets.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
             .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders_together")))
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("_n").alias("n_a"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("_n").alias("n_b"))
    out = pairs.join(na, "product_a").join(nb, "product_b")
    t = F.col("orders_together").cast("double")
    return out.select("product_a", "product_b", "orders_together", (t / n_baskets).alias("support"),
                      (t / F.col("n_a")).alias("confidence_ab"), (t / F.col("n_b")).alias("confidence_ba"),
                      (t * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load(spark, data_dir, "purchase_lines").where(F.col("order_id").isNotNull() & F.col("line_no").isNotNull())
    orders = lines.groupBy("order_id").agg(F.min_by(
        F.struct("status", "delivered_at", "promised_on"), F.col("line_no")).alias("o")).select("order_id", "o.*")
    done = orders.where(F.col("status").isin("delivered", "returned") & F.col("delivered_at").isNotNull()
                        & F.col("promised_on").isNotNull())
    late_days = F.datediff(utc_date("delivered_at"), "promised_on")
    return (done.groupBy(month_start("promised_on").alias("promised_month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late_days > 0).alias("late_orders"),
                 F.avg(F.when(late_days > 0, late_days.cast("double"))).alias("mean_days_late"))
            .select("promised_month", "delivered_orders", "late_orders",
                    safe_div("late_orders", "delivered_orders").alias("late_share"), "mean_days_late"))
