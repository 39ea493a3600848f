"""Generic summaries: column profiles, grouped descriptions, histograms, top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_wall


def render(col: Column, type_name: str) -> Column:
    """A value as text: timestamps as UTC 'yyyy-MM-dd HH:mm:ss[.ffffff]',
    dates as yyyy-MM-dd, numbers in plain notation with their scale."""
    if type_name == "timestamp":
        return utc_wall(col).cast("string")
    if type_name == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: position, rows, NULLs, distinct values, min and max as text.

    Counts, minima and maxima come from one plain aggregate in each column's
    own type.  Distinct values come from stacking (position, value as text)
    and counting distinct pairs, which avoids one expansion of the table per
    column; text is exact for integers, fixed-scale decimals, dates,
    booleans and strings, and timestamps count by their microseconds, which no time zone changes.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    structs = [F.struct(
        F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
        (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
        render(F.col(f"_lo{i}"), f.dataType.typeName()).alias("min_value"),
        render(F.col(f"_hi{i}"), f.dataType.typeName()).alias("max_value")) for i, f in enumerate(fields)]
    plain = df.agg(*aggs).select("_rows", F.explode(F.array(*structs)).alias("s")).select("_rows", "s.*")
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), (
            F.unix_micros(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)).cast("string").alias("v"))
        for i, f in enumerate(fields)])).alias("s")).select("s.position", "s.v")
    distinct = (stacked.where(F.col("v").isNotNull()).distinct()
                .groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values")))
    # Both sides hold one row per profiled column.
    out = plain.join(distinct, "position", "left")
    return out.select(
        "column_name", F.col("position").cast("int").alias("position"), F.col("_rows").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value")


def describe_by(df: DataFrame, by: list[str], value: str, quantiles=(0.25, 0.5, 0.75),
                names=("q1", "median", "q3")) -> DataFrame:
    """Count, mean, sample standard deviation and interpolated quantiles of
    ``value`` for every prefix of ``by`` (a rollup), with ``grouping_id``.

    Quantiles are exact: ``percentile`` keeps one count per distinct value of
    a group, not its rows.
    """
    x = F.col(value).cast("double")
    out = (df.rollup(*by)
           .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(x).alias("n"), F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"), F.percentile(x, F.array(*[F.lit(q) for q in quantiles])).alias("_q")))
    return out.select(*by, "grouping_id", "n", "mean", "stddev",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def histogram(df: DataFrame, value: str, width: int, by: list[str] = ()) -> DataFrame:
    """Non-empty bins ``floor(value / width) * width`` with their count and
    their share of the group's rows (NULL values are left out)."""
    rows = df.where(F.col(value).isNotNull())
    per = rows.groupBy(*by, (F.floor(F.col(value) / width) * width).cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("count"))
    # One row per group and bin: a bounded table for the share window.
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return per.withColumn("share", F.col("count") / F.sum("count").over(w))


def top_k(df: DataFrame, order: list[Column], k: int, by: list[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order), overall or per group.

    Overall, this is a distributed take-ordered; per group, a filter on
    ``row_number`` that Spark plans as a per-partition group limit before the
    window.
    """
    if not by:
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
