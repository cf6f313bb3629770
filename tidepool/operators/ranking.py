"""Global ranks and running totals without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here the distinct values are counted first (map-side combine, so heavily tied
values cost nothing) and cut into ranges at approximate quantiles; each range
computes local running totals and adds the totals of all earlier ranges,
which form a table of one row per range.  Range numbers are a deterministic
function of the value, so every use of them agrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_id(value: F.Column, bounds: list[float]) -> F.Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= value))


def running_total(df: DataFrame, order_col: str, value_col: str, out: str = "before",
                  ascending: bool = True, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value_col`` over all rows strictly before each row
    in ``order_col`` order.  ``order_col`` must be unique and non-null."""
    spark = df.sparkSession
    n = ranges or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sign = 1.0 if ascending else -1.0
    keyed = df.withColumn("_k", F.col(order_col).cast("double") * F.lit(sign))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(keyed.approxQuantile("_k", probs, 0.001)))
    keyed = keyed.withColumn("_rid", _range_id(F.col("_k"), bounds))
    order = F.col(order_col).asc() if ascending else F.col(order_col).desc()
    local = Window.partitionBy("_rid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = keyed.withColumn("_local", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
    totals = keyed.groupBy("_rid").agg(F.sum(value_col).alias("_rtotal"))
    # one row per range: a table of at most ``n`` rows
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_rtotal").over(
        Window.orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_rtotal")
    joined = with_local.join(F.broadcast(offsets), "_rid")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_rid", "_k", "_local", "_offset")


def rank_by(df: DataFrame, value_col: str, out: str, ascending: bool = True) -> DataFrame:
    """SQL ``RANK()`` of ``value_col`` over the whole frame (ties share the
    lowest rank), computed without moving all rows into one task."""
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_total(counts, value_col, "_n", "_before", ascending)
    ranks = ranks.select(value_col, (F.col("_before") + 1).alias(out))
    return df.join(ranks, value_col)
