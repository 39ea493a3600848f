"""Global running totals without a single-task window.

A window with no partition key runs in one task, which does not survive a
large table.  Instead the ordering key is cut into ranges whose edges come
from ``approxQuantile`` (one small job at plan time).  Each range is totalled,
the handful of range totals get an exclusive prefix sum, and a window inside
each range finishes the job.  Edges only affect balance, never the result.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def _numeric(col: Column, kind: str) -> Column:
    if kind == "date":
        return F.unix_date(col).cast("double")
    if kind == "timestamp":
        return F.unix_micros(col).cast("double")
    return col.cast("double")


def prefix_sums(df: DataFrame, order_col: str, sums: list[str], descending: bool = False,
                tiebreak: list[str] = (), buckets: int | None = None, reuse_input: bool = True,
                edges: list[float] | None = None) -> DataFrame:
    """Add ``<s>_before`` for each column ``s``: the sum of ``s`` over all rows
    strictly before the row in the order (``order_col`` then ``tiebreak``,
    ascending unless ``descending``; the tie-break is always ascending).

    The order must be total: ``order_col`` plus ``tiebreak`` unique per row.
    With ``reuse_input`` the input is checkpointed first, as it is read three
    times (bucket edges, bucket totals, rows); pass False when it is already
    cheap to recompute.  ``edges`` (in the order's direction: negated when
    descending) skips the quantile job when the caller already has them.
    """
    spark = df.sparkSession
    if reuse_input:
        df = materialize(df)
    kind = df.schema[order_col].dataType.typeName()
    if buckets is None:
        buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_pkey", _numeric(F.col(order_col), kind) * F.lit(sign))
    if edges is None:
        probs = [i / buckets for i in range(1, buckets)]
        edges = keyed.approxQuantile("_pkey", probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    splits = [float("-inf")] + sorted({e for e in edges if e == e}) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_pkey", outputCol="_pbucket",
                          handleInvalid="keep").transform(keyed)
    # Bucket totals: at most len(splits) rows, so a global window and a
    # broadcast of them are bounded by the bucket count, not by the data.
    totals = bucketed.groupBy("_pbucket").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    wb = Window.orderBy("_pbucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pbucket", *[F.coalesce(F.sum(f"_t_{s}").over(wb), F.lit(0)).alias(f"_o_{s}")
                                          for s in sums])
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    order += [F.col(c).asc() for c in tiebreak]
    wi = Window.partitionBy("_pbucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(F.broadcast(offsets), "_pbucket")
    for s in sums:
        out = out.withColumn(f"{s}_before", F.col(f"_o_{s}") + F.coalesce(F.sum(s).over(wi), F.lit(0)))
    return out.drop("_pkey", "_pbucket", *[f"_o_{s}" for s in sums])
