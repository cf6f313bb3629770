"""Describe what a dataset holds by scanning its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.lake import Lake
from tidepool.operators.keyed import union_all
from tidepool.sources import given
from tidepool.sources.files import register_table

CUSTOMER_LAKE_TABLES = ["campaigns", "profiles", "touchpoints", "purchases", "profile_changes",
                        "landed_files", "lake_parts", "churn_labels"]


def describe_frame(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, rows and nulls, from one scan that
    counts all columns at once (NaN and empty values are not null)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("_nonnull"))
        for i, f in enumerate(fields)]))
    return agg.select("_rows", stacked.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "c.position", "c.data_type",
        F.col("_rows").alias("rows"), (F.col("_rows") - F.col("c._nonnull")).alias("nulls"))


def describe_dataset(lake: Lake, dataset: str, groups: list[str] | None = None) -> DataFrame:
    """Describe every table of a dataset; the per-table scans run as one job."""
    frames = [describe_frame(lake.read(dataset, t, groups), t) for t in lake.tables(dataset, groups)]
    if not frames:
        return lake.spark.createDataFrame(
            [], "table_name STRING, column_name STRING, position INT, data_type STRING, rows BIGINT, nulls BIGINT")
    return union_all(frames)


def describe_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the delivered customer-lake tables in place as one dataset
    (nothing copied) and describe it."""
    lake = Lake.for_job(spark, "describe")
    for t in CUSTOMER_LAKE_TABLES:
        register_table(lake, "customer_lake", t, given.table_path(tables_dir, t), zone="raw")
    return describe_dataset(lake, "customer_lake")


def list_lake_datasets(lake: Lake, search: str = "") -> DataFrame:
    """The lake's datasets whose names contain ``search`` (ignoring case; empty
    matches all), with table, file, row and byte totals from one scan of each
    table's file metadata.  Tables without rows count as tables, with 0 files read."""
    spark = lake.spark
    prefix = f"{lake.catalog_prefix}__" if lake.catalog_prefix else ""
    frames = []
    for db in sorted(d.name for d in spark.catalog.listDatabases()):
        if prefix and not db.startswith(prefix):
            continue
        segments = db[len(prefix):].split("__")
        groups, dataset = segments[:-1], segments[-1]
        if search.lower() not in dataset.lower():
            continue
        for table in lake.tables_in(db):
            about = [F.lit("/".join(groups)).alias("groups_path"), F.lit(dataset).alias("dataset"),
                     F.lit(table).alias("table_name")]
            files = (spark.table(lake.stored_in(db, table))
                     .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("size"))
                     .groupBy("f", "size").agg(F.count(F.lit(1)).alias("rows")))
            frames.append(files.select(*about, "f", "size", "rows"))
            frames.append(spark.range(1).select(*about))  # names the table where it has no rows
    if not frames:
        return spark.createDataFrame([], "groups_path STRING, dataset STRING, tables BIGINT, files BIGINT, "
                                         "rows BIGINT, bytes BIGINT")
    return union_all(frames).groupBy("groups_path", "dataset").agg(
        F.countDistinct("table_name").alias("tables"), F.count("f").alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))


def catalog_dataset_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the delivered customer-lake tables in place (nothing copied),
    split over two datasets, and list the lake's datasets from the catalog
    with table, file, row and byte totals."""
    lake = Lake.for_job(spark, "catalog-totals")
    for t in CUSTOMER_LAKE_TABLES:
        dataset = "shop_events" if t in ("touchpoints", "purchases") else "customer_lake"
        register_table(lake, dataset, t, given.table_path(tables_dir, t), zone="raw")
    return list_lake_datasets(lake)
