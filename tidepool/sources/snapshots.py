"""Snapshot-partitioned tables: each extract is one ``snapshot=<value>``
partition; the latest version of a table is its greatest snapshot.

Reads filter on the partition column with a scalar subquery, which Spark
evaluates first and then applies as a partition filter, so only the chosen
snapshot's files are opened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.lake import Lake


def latest(df: DataFrame, snapshot: str = "snapshot") -> DataFrame:
    """Rows of the greatest snapshot (the whole frame if it has no snapshot column)."""
    if snapshot not in df.columns:
        return df
    return df.where(F.col(snapshot) == df.select(F.max(snapshot)).scalar())


def as_of(df: DataFrame, when: str, snapshot: str = "snapshot") -> DataFrame:
    """Rows of the greatest snapshot on or before ``when`` (none if there is none)."""
    cutoff = F.lit(when).cast("date")
    chosen = df.where(F.col(snapshot) <= cutoff).select(F.max(snapshot)).scalar()
    return df.where((F.col(snapshot) <= cutoff) & (F.col(snapshot) == chosen))


def stored_as_of(lake: Lake, dataset: str, table: str, when: str | None = None,
                 groups: list[str] | None = None, snapshot: str = "snapshot") -> DataFrame:
    """The latest snapshot of a table partitioned by ``snapshot``, or that on or before
    ``when``.  The catalog lists the snapshots, so only the chosen one's files are opened."""
    name = lake.stored_name(dataset, table, groups)
    df = lake.spark.table(name)
    value = F.regexp_extract("partition", rf"(?:^|/){snapshot}=([^/]*)", 1).cast(df.schema[snapshot].dataType)
    listed = lake.spark.sql(f"SHOW PARTITIONS {name}").select(value.alias("at"))
    chosen = (listed.where(F.col("at") <= F.lit(when)) if when else listed).agg(F.max("at")).first()[0]
    return df.where(F.col(snapshot) == F.lit(chosen).cast(df.schema[snapshot].dataType))


def write_extract(lake: Lake, df: DataFrame, dataset: str, table: str, snapshot: str = "snapshot",
                  groups: list[str] | None = None, zone: str | None = None) -> str:
    """Write rows (of one or more snapshots) into a snapshot-partitioned table,
    replacing only the partitions being written; a rerun rewrites, never
    appends twice."""
    name = lake.name(dataset, table, groups)
    path = lake.table_path(dataset, table, groups)
    if not lake.exists(dataset, table, groups):
        lake.write_table(df, dataset, table, groups, mode="error", partition_by=[snapshot], zone=zone)
        return name
    cols = lake.spark.table(name).columns
    (df.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(snapshot).parquet(path))
    lake.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    lake.spark.catalog.refreshTable(name)
    return name


def snapshot_values(df: DataFrame, snapshot: str = "snapshot") -> list:
    """The distinct snapshots, sorted: table metadata, one value per extract."""
    return [r[0] for r in df.select(snapshot).distinct().orderBy(snapshot).collect()]
