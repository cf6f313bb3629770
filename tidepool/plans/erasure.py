"""Erase customers who asked to be forgotten from all tables that hold their data.

Only tables and partitions with such rows are written again, aside, and each is then
switched in one catalog step.  A run that stops midway can simply be repeated.  The old
files still hold the erased rows: the report names their folders, and whoever runs the lake
deletes these once no reader uses them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.lake import Lake, quote, sql_text
from tidepool.plans.profiles import RECORD, fold_changes
from tidepool.session import written
from tidepool.sources.files import partition_columns

#: What names a customer's rows in each table.  Profiles come last, as they link records to customers.
ERASED_BY = {"touchpoints": ["customer_id"], "purchases": ["customer_id"], "churn_labels": ["customer_id"],
             "profile_changes": RECORD, "profiles": RECORD}
REPORT = "table_name STRING, rows_before BIGINT, rows_erased BIGINT, rows_kept BIGINT, superseded ARRAY<STRING>"


def withdrawn_customers(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """The customers of records whose last change is a delete."""
    deleted = fold_changes(changes).where("deleted").select(*RECORD)
    return (profiles.where(F.col("customer_id").isNotNull()).join(deleted, RECORD, "left_semi")
            .select("customer_id").distinct())


def _location(lake: Lake, name: str, partition: str = "") -> str:
    rows = lake.spark.sql(f"DESCRIBE FORMATTED {name} {partition}").where("trim(col_name) = 'Location'").collect()
    return rows[-1 if not partition else 0]["data_type"]


def erase_rows(lake: Lake, name: str, path: str, gone: DataFrame) -> tuple[int, int, list[str]]:
    """Take the rows that match a row of ``gone`` (on all its columns, each once) out of a table.

    New files go below ``path``.  Returns the rows before, those erased, and the folders left behind."""
    spark, keys = lake.spark, gone.columns
    rows, parts = spark.table(name), partition_columns(spark, name)
    found = rows.join(gone.withColumn("_gone", F.lit(True)), keys, "left").groupBy(*parts).agg(
        F.count("*").alias("_rows"), F.count("_gone").alias("_erased")).collect()  # a row per partition
    before, erased = (sum(r[c] for r in found) for c in ("_rows", "_erased"))
    hit = [r for r in found if r["_erased"]]
    if not hit:
        return before, 0, []
    folder, left = f"{path}/kept-{uuid.uuid4().hex[:12]}", []
    kept = rows.join(gone, keys, "left_anti").select(*rows.columns)
    if not parts:
        kept.write.parquet(folder)
        left.append(_location(lake, name))
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{sql_text(folder)}'")
    else:
        touched = spark.createDataFrame([tuple(r[p] for p in parts) for r in hit], rows.select(*parts).schema)
        kept.join(F.broadcast(touched), parts, "left_semi").write.partitionBy(*parts).parquet(folder)
        for row in hit:
            spec = ", ".join(f"{quote(p)} = '{sql_text(row[p])}'" for p in parts)
            target = "/".join([folder, *(f"{p}={row[p]}" for p in parts)])
            fs.mkdirs(spark, target)  # a partition that lost all its rows has no folder yet
            left.append(_location(lake, name, f"PARTITION ({spec})"))
            spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{sql_text(target)}'")
    spark.catalog.refreshTable(name)
    return before, erased, left


def erase_customers(lake: Lake, dataset: str, groups: list[str] | None, customers: DataFrame) -> DataFrame:
    """Erase ``customers`` (``customer_id``) from the dataset's tables, old snapshots included.

    With a customer go all rows of every record that carries the customer's id in any snapshot.  Rows
    without a customer stay.  Returns per table the rows before, erased and kept, and ``superseded``, the
    folders to delete.  A second run with the same customers changes nothing."""
    asked = written(customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct(), "erased-customers")
    profiles = lake.read(dataset, "profiles", groups)
    records = written(profiles.join(asked, "customer_id", "left_semi").select(*RECORD).distinct(), "erased-records")
    report = []
    for table, keys in ERASED_BY.items():
        before, erased, left = erase_rows(lake, lake.stored_name(dataset, table, groups),
                                          lake.table_path(dataset, table, groups), records if keys == RECORD else asked)
        report.append((table, before, erased, before - erased, left))
    return lake.spark.createDataFrame(report, REPORT)
