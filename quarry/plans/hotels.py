"""Hotel booking reports over the booking change log.

Most reports use the current state of each booking: the version with the
latest ``updated_at``.  A stay is a current booking that was not cancelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import safe_div
from quarry.functions.timecols import month_start, utc_date
from quarry.operators.summaries import describe_by, histogram, profile_columns, top_k
from quarry.plans.inputs import current_bookings, load, nights
from quarry.session import materialize
from quarry.sources.changes import merge_versions, read_latest
from quarry.sources.schemas import HOTEL_BOOKINGS
from quarry.sources.sinks import output_dir


_NIGHTS = ["stays_in_weekend_nights", "stays_in_week_nights"]


def _current(spark, data_dir, *columns: str) -> DataFrame:
    return current_bookings(load(spark, data_dir, "hotel_bookings"), ["is_canceled", *columns])


def _stays(spark, data_dir, *columns: str) -> DataFrame:
    return _current(spark, data_dir, *columns).where(~F.col("is_canceled"))


def booking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, "hotel_id", "arrival_date", "adr", *_NIGHTS).withColumn("_nights", nights())
    stay = ~F.col("is_canceled")
    out = (cur.groupBy("hotel_id", F.trunc("arrival_date", "month").alias("arrival_month"))
           .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("is_canceled")).alias("canceled"),
                F.count_if(stay).alias("stays"),
                F.avg(F.when(stay, F.col("_nights").cast("double"))).alias("mean_nights"),
                F.sum(F.when(stay, F.col("adr") * F.col("_nights"))).cast("decimal(38,2)").alias("revenue"),
                F.sum(F.when(stay, F.col("_nights"))).alias("_nights_total")))
    return out.select(
        "hotel_id", "arrival_month", "bookings", "canceled", safe_div("canceled", "bookings").alias("cancel_rate"),
        "stays", "mean_nights", F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue"),
        safe_div("revenue", "_nights_total").alias("adr_per_night"))


def _lead_band(lead):
    return (F.when(lead < 7, "0-6").when(lead < 30, "7-29").when(lead < 90, "30-89").otherwise("90+"))


def cancellation_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, "hotel_id", "lead_time").where(F.col("lead_time").isNotNull())
    return (cur.groupBy("hotel_id", _lead_band(F.col("lead_time")).alias("lead_band"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("is_canceled")).alias("canceled"))
            .withColumn("cancel_rate", safe_div("canceled", "bookings")))


def booking_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = _stays(spark, data_dir, "hotel_id", "arrival_date")
    months = list(range(1, 13))
    pivot = (stays.withColumn("_m", F.month("arrival_date"))
             .groupBy("hotel_id", F.year("arrival_date").alias("arrival_year")).pivot("_m", months).count())
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months]
    out = pivot.select("hotel_id", F.col("arrival_year").cast("int"), *cols)
    total = sum((F.col(f"m{m:02d}") for m in months[1:]), F.col("m01"))
    return out.withColumn("total", total)


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms taken per hotel and night: each stay fans out to its nights and
    is counted straight away, map-side."""
    stays = _stays(spark, data_dir, "hotel_id", "arrival_date", *_NIGHTS).withColumn("_n", nights()).where(F.col("_n") > 0)
    per_night = (stays.select("hotel_id", F.explode(F.sequence(
        "arrival_date", F.date_add("arrival_date", F.col("_n") - 1))).alias("night"))
        .groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("rooms_taken")))
    hotels = load(spark, data_dir, "hotels").select("hotel_id", "rooms").dropDuplicates(["hotel_id"])
    return (per_night.join(hotels, "hotel_id", "left")
            .select("hotel_id", "night", "rooms_taken", "rooms",
                    safe_div("rooms_taken", F.when(F.col("rooms") != 0, F.col("rooms"))).alias("occupancy")))


def top_guest_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    per = _stays(spark, data_dir, "hotel_id", "country").groupBy("hotel_id", "country").agg(
        F.count(F.lit(1)).alias("stays"))
    # One row per hotel and country: the per-hotel total is a bounded window.
    per = per.withColumn("_total", F.sum("stays").over(Window.partitionBy("hotel_id")))
    top = top_k(per, [F.col("stays").desc(), F.col("country").asc_nulls_last()], k, by=["hotel_id"])
    return top.select("hotel_id", "rank", "country", "stays", safe_div("stays", "_total").alias("share"))


def room_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = _stays(spark, data_dir, "hotel_id", "reserved_room_type", "assigned_room_type")
    return (stays.groupBy("hotel_id", "reserved_room_type")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.count_if(~F.col("assigned_room_type").eqNullSafe(F.col("reserved_room_type"))).alias("reassigned"))
            .withColumn("share", safe_div("reassigned", "stays")))


def _rate_values(spark, data_dir) -> DataFrame:
    return _stays(spark, data_dir, "hotel_id", "adr", *_NIGHTS).where(nights() > 0).select("hotel_id", "adr")


def adr_summary_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the daily rate per hotel, per hotel type and overall.

    Quartiles are exact (``percentile`` keeps a count per distinct rate).
    """
    hotels = load(spark, data_dir, "hotels").select("hotel_id", "hotel_type").dropDuplicates(["hotel_id"])
    vals = _rate_values(spark, data_dir).join(hotels, "hotel_id", "left")
    return describe_by(vals, ["hotel_type", "hotel_id"], "adr")


APPROX_QS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_adr_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile summaries per hotel; each returned value is
    an actual rate, within n / accuracy ranks of the exact position."""
    vals = _rate_values(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in APPROX_QS])
    per = vals.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.percentile_approx("adr", qs, accuracy).alias("_v"))
    return per.select("hotel_id", F.posexplode("_v").alias("_i", "value"), "n").select(
        "hotel_id", F.element_at(qs, F.col("_i") + 1).alias("q"), "n", F.col("value").cast("decimal(10,2)"))


def lead_time_histogram(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    cur = _current(spark, data_dir, "lead_time")
    return histogram(cur, "lead_time", width, by=["is_canceled"]).select(
        "is_canceled", "bin_start", F.col("count").alias("bookings"), "share")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every column of
    the raw booking log, repeats and older versions included."""
    return profile_columns(load(spark, data_dir, "hotel_bookings"))


BOOKING_VERSIONS = {"key": "booking_id", "version": "updated_at", "schema": HOTEL_BOOKINGS}


def merge_latest(spark: SparkSession, target: str, changes: DataFrame) -> DataFrame:
    """Merge change rows into the bookings table at ``target`` and return the current bookings.

    The latest ``updated_at`` per booking_id wins whatever the arrival order,
    and merging the same rows again changes nothing.
    """
    merge_versions(changes, target, **BOOKING_VERSIONS)
    return read_latest(spark, target, **BOOKING_VERSIONS)


def hotel_bookings_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the whole booking change log to the current-bookings table."""
    path = target or output_dir(spark, "hotel_bookings_upsert", data_dir)
    return merge_latest(spark, path, load(spark, data_dir, "hotel_bookings"))


def hotel_revpar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly room KPIs per hotel from the nights actually stayed.

    Each stay contributes its daily rate on every night it holds, so a stay
    across a month end is split between the months.  rooms_available is the
    hotel's capacity times the days of the month; occupancy, ADR (revenue per
    occupied room-night) and RevPAR (revenue per available room-night) follow.
    """
    stays = _stays(spark, data_dir, "hotel_id", "arrival_date", "adr", *_NIGHTS).withColumn("_n", nights()) \
        .where(F.col("_n") > 0)
    per_night = stays.select("hotel_id", "adr", F.explode(F.sequence(
        "arrival_date", F.date_add("arrival_date", F.col("_n") - 1))).alias("night"))
    monthly = per_night.groupBy("hotel_id", F.trunc("night", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("room_nights"), F.sum("adr").cast("decimal(38,2)").alias("room_revenue"))
    hotels = load(spark, data_dir, "hotels").select("hotel_id", "rooms").dropDuplicates(["hotel_id"])
    available = (F.col("rooms") * F.dayofmonth(F.last_day("month"))).cast("bigint")
    return (monthly.join(hotels, "hotel_id", "left")
            .select("hotel_id", "month", "room_nights", "room_revenue", available.alias("rooms_available"),
                    safe_div("room_nights", F.when(available > 0, available)).alias("occupancy"),
                    safe_div("room_revenue", "room_nights").alias("adr"),
                    safe_div("room_revenue", F.when(available > 0, available)).alias("revpar")))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms and revenue on the books at each month's start, by hotel and month of arrival, against a year before.

    A booking is on the books from the first month start after it was made until
    it arrives or is cancelled.
    """
    stays = _current(spark, data_dir, "hotel_id", "booked_on", "arrival_date", "status_date", "adr", *_NIGHTS)
    last = F.when(~F.col("is_canceled"), F.col("arrival_date")).when(
        F.col("status_date").isNotNull(), F.least("arrival_date", "status_date"))
    stays = stays.select("hotel_id", "adr", nights().alias("_n"), F.trunc("arrival_date", "month").alias("arrival_month"),
                         F.add_months(F.trunc("booked_on", "month"), 1).alias("_first"), F.trunc(last, "month").alias("_last"))
    months = F.sequence("_first", "_last", F.expr("interval 1 month"))
    booked = stays.where((F.col("_first") <= F.col("_last")) & F.col("arrival_month").isNotNull()).withColumn(
        "snapshot_date", F.explode(months))
    key = ["hotel_id", "snapshot_date", "arrival_month"]
    pace = booked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("_n").cast("bigint").alias("room_nights"),
        F.sum(F.col("adr") * F.col("_n")).cast("decimal(38,2)").alias("revenue"))
    # Each row also stands for the year after, so the comparison needs no second pass over the bookings.
    now = F.struct(*key, "bookings", "room_nights", "revenue", F.lit(None).cast("bigint").alias("before"))
    later = F.struct("hotel_id", *(F.add_months(c, 12).alias(c) for c in key[1:]), F.lit(None).cast("bigint").alias("bookings"),
                     F.lit(None).cast("bigint").alias("room_nights"), F.lit(None).cast("decimal(38,2)").alias("revenue"),
                     F.col("room_nights").alias("before"))
    both = pace.select(F.explode(F.array(now, later)).alias("r")).select("r.*").groupBy(*key).agg(
        *(F.max(c).alias(c) for c in ("bookings", "room_nights", "revenue")), F.max("before").alias("room_nights_last_year"))
    return both.where("bookings is not null").withColumn("pace_change", safe_div("room_nights", "room_nights_last_year") - 1)


def booking_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking open at each month's start, as the log knew it then, with its later outcome.

    A version is what is known from the month after it was written to the month
    in which the next one is.  Each version is spread over just the months it is
    open in; a hotel's past bookings are counted by adding a version where it
    begins to count and taking it off where it ends, summed over the months.
    """
    columns = ["hotel_id", "deposit_type", "special_requests", "adr", "arrival_date", "is_canceled"]
    log = load(spark, data_dir, "hotel_bookings").where(F.col("booking_id").isNotNull()).select(
        "booking_id", "updated_at", *columns, nights().cast("int").alias("nights")).dropDuplicates(["booking_id", "updated_at"])
    booking = Window.partitionBy("booking_id").orderBy("updated_at")
    month = month_start(utc_date("updated_at"))
    versions = materialize(log.select(
        "*", F.add_months(month, 1).alias("known_from"), F.lead(month).over(booking).alias("known_to"),
        F.last("is_canceled").over(booking.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("canceled_later")
    ).where("known_to is null or known_from <= known_to"))

    last_open = F.least("known_to", month_start("arrival_date"))
    open_ones = versions.where(~F.col("is_canceled") & (F.col("known_from") <= last_open)).withColumn(
        "as_of", F.explode(F.sequence("known_from", last_open, F.expr("interval 1 month"))))

    counts_from = F.greatest("known_from", F.add_months(month_start("arrival_date"), 1))
    past = versions.where(F.col("known_to").isNull() | (counts_from <= F.col("known_to")))
    steps = past.select("hotel_id", "is_canceled", F.explode(F.array(
        F.struct(counts_from.alias("month"), F.lit(1).alias("step")),
        F.struct(F.add_months("known_to", 1).alias("month"), F.lit(-1).alias("step")))).alias("s")).where("s.month is not null")
    changes = steps.groupBy("hotel_id", F.col("s.month").alias("as_of")).agg(
        F.sum("s.step").alias("past"), F.sum(F.when(F.col("is_canceled"), F.col("s.step")).otherwise(0)).alias("canceled"))
    # One row per hotel and month from here on.
    months = open_ones.select("hotel_id", "as_of").distinct()
    so_far = Window.partitionBy("hotel_id").orderBy("as_of")
    hotels = months.join(changes, ["hotel_id", "as_of"], "full").select(
        "hotel_id", "as_of", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("past", "canceled")))
    return open_ones.join(hotels, ["hotel_id", "as_of"]).select(
        "as_of", "booking_id", "hotel_id", F.datediff("arrival_date", "as_of").alias("days_to_arrival"), "nights", "adr", "deposit_type",
        "special_requests", F.col("past").alias("hotel_past_bookings"), safe_div("canceled", "past").alias("hotel_cancel_rate"), "canceled_later")
