"""Values carried along a time line, for keys of any size.

A key's rows are cut into buckets of time.  Windows look at the rows of one bucket, and
then at one summary row per bucket, so a key that holds half of a table is spread over as
many tasks as it has buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import MICROS_PER_SECOND, epoch_micros

BUCKET_SECONDS = 3_600


def with_neighbours(rows: DataFrame, key: str, time: str, tie: str, value: str,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``rows`` with the nearest non-null ``value`` of the same key ``later`` and ``earlier``.

    A key's rows are ordered by ``time`` and ``tie``; a row's own value counts as neither."""
    rows = rows.withColumn("_bucket", F.floor(epoch_micros(time) / F.lit(bucket_seconds * MICROS_PER_SECOND)))
    here = Window.partitionBy(key, "_bucket").orderBy(time, tie)
    after, before = here.rowsBetween(1, Window.unboundedFollowing), here.rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(value).isNotNull(), F.struct(time, tie, value))
    ends = rows.groupBy(key, "_bucket").agg(F.min(known)[value].alias("_first"), F.max(known)[value].alias("_last"))
    buckets = Window.partitionBy(key).orderBy("_bucket")
    around = ends.select(
        key, "_bucket",
        F.first("_first", True).over(buckets.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
        F.last("_last", True).over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    near = rows.withColumn("_after", F.first(value, True).over(after)).withColumn("_before", F.last(value, True).over(before))
    return near.join(around, [key, "_bucket"]).select(
        *rows.drop("_bucket").columns, F.coalesce("_after", "_later").alias("later"),
        F.coalesce("_before", "_earlier").alias("earlier"))


def counts_until(rows: DataFrame, probes: DataFrame, keys: list[str], bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``probes`` with ``n``, how many ``rows`` of the same ``keys`` have a ``time`` (microseconds) up to theirs."""
    bucket = F.floor(F.col("time") / F.lit(bucket_seconds * MICROS_PER_SECOND)).alias("_bucket")
    columns = [c for c in probes.columns if c not in keys]
    line = rows.select(*keys, "time", bucket, F.lit(1).alias("_row"), F.lit(None).alias("_probe")).unionByName(
        probes.select(*keys, "time", bucket, F.lit(0).alias("_row"), F.struct(*columns).alias("_probe")))
    here = Window.partitionBy(*keys, "_bucket").orderBy("time", F.desc("_row")).rowsBetween(Window.unboundedPreceding, 0)
    totals = line.groupBy(*keys, "_bucket").agg(F.sum("_row").alias("_all"))
    earlier = F.sum("_all").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    counted = line.withColumn("_here", F.sum("_row").over(here)).where("_row = 0")
    return counted.join(totals.select(*keys, "_bucket", earlier.alias("_earlier")), [*keys, "_bucket"]).select(
        *keys, "_probe.*", (F.col("_here") + F.coalesce("_earlier", F.lit(0))).alias("n"))
