"""Land files as tables: CSV ingest (with dry run), registering Parquet
folders in place, whole directory trees, table creation from a source spec
and independent clones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from tidepool import fs
from tidepool.lake import Lake, quote, sql_text
from tidepool.operators.keyed import union_all
from tidepool.sinks.files import csv_options

SPARK_PROPERTY_PREFIXES = ("spark.", "transient_lastDdlTime", "is_managed_location", "option.")


def read_csv_file(spark: SparkSession, path: str, schema: StructType | str | None = None,
                  null_value: str | None = None, multi_line: bool = True,
                  mode: str = "FAILFAST") -> DataFrame:
    """Read CSV with a header, doubled-quote escapes and kept white space.
    ``multi_line`` allows line breaks in quoted fields; turn it off for large
    one-record-per-line files so that they can be split."""
    opts = csv_options(null_value)
    opts["multiLine"] = "true" if multi_line else "false"
    opts["mode"] = mode
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def stem(path: str) -> str:
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return os.path.splitext(base)[0]


def ingest_file(lake: Lake, path: str, dataset: str, table: str | None = None,
                schema: StructType | str | None = None, zone: str | None = None,
                details: dict | None = None, groups: list[str] | None = None, mode: str = "error",
                null_value: str | None = None, multi_line: bool = True) -> str:
    """Land a CSV file (or folder of CSV files) as a Parquet table; a
    malformed record fails the job and nothing is written."""
    table = table or stem(path)
    if mode == "error" and lake.exists(dataset, table, groups):
        raise FileExistsError(f"table {dataset}.{table} exists; give a write mode")
    df = read_csv_file(lake.spark, path, schema, null_value, multi_line, "FAILFAST")
    return lake.write_table(df, dataset, table, groups, mode=mode, zone=zone, details=details)


def ingest_dry_run(spark: SparkSession, path: str, schema: StructType | str,
                   null_value: str | None = None, multi_line: bool = True) -> DataFrame:
    """What an ingest would load, without writing anything: one row per
    column with its type, rows, nulls and malformed rows."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    corrupt = "_corrupt_record"
    full = StructType(schema.fields + [StructType.fromDDL(f"{corrupt} STRING").fields[0]])
    opts = csv_options(null_value)
    opts.update({"multiLine": "true" if multi_line else "false", "mode": "PERMISSIVE",
                 "columnNameOfCorruptRecord": corrupt})
    df = spark.read.options(**opts).schema(full).csv(path)
    ok = F.col(corrupt).isNull()
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(~ok, 1)).alias("malformed"),
                 *[F.count(F.when(ok & F.col(f.name).isNull(), 1)).alias(f"_n{i}")
                   for i, f in enumerate(schema.fields)])
    stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                           F.lit(f.dataType.simpleString()).alias("data_type"),
                                           F.col(f"_n{i}").alias("nulls"))
                                  for i, f in enumerate(schema.fields)]))
    return agg.select(stacked.alias("c"), "rows", "malformed").select("c.*", "rows", "malformed")


def register_table(lake: Lake, dataset: str, table: str, path: str, zone: str | None = None,
                   details: dict | None = None, groups: list[str] | None = None) -> str:
    """Make Parquet files already in storage queryable as a table, in place:
    nothing is copied.  ``key=value`` folders become partition columns, and
    every partition is discovered at registration."""
    lake.ensure_database(dataset, groups)
    name = lake.name(dataset, table, groups)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    lake.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    if lake.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
            F.col("col_name") == "# Partition Information").limit(1).count():
        lake.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    lake.set_properties(dataset, table, zone, details, groups)
    lake.spark.catalog.refreshTable(name)
    return name


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def user_properties(lake: Lake, name: str) -> dict:
    rows = lake.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows if not r["key"].startswith(SPARK_PROPERTY_PREFIXES)}


def clone_table(lake: Lake, src: tuple, dst: tuple, mode: str = "error") -> str:
    """Copy a table into a new, independent table (data, not references) with
    the same columns, partitioning and properties."""
    src_name = lake.name(*src)
    parts = partition_columns(lake.spark, src_name)
    props = user_properties(lake, src_name)
    df = lake.spark.table(src_name)
    name = lake.write_table(df, dst[0], dst[1], dst[2] if len(dst) > 2 else None, mode=mode,
                            partition_by=parts or None)
    if props:
        body = ", ".join(f"'{sql_text(k)}' = '{sql_text(v)}'" for k, v in props.items())
        lake.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({body})")
    return name


def create_empty_table(lake: Lake, dataset: str, table: str, schema: StructType | str,
                       zone: str | None = None, details: dict | None = None,
                       groups: list[str] | None = None, partition_by: list[str] | None = None) -> str:
    if not schema:
        raise ValueError("an empty table needs a schema")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = lake.spark.createDataFrame([], schema)
    return lake.write_table(df, dataset, table, groups, mode="error", partition_by=partition_by,
                            zone=zone, details=details)


SOURCE_KINDS = ("local_path", "storage_path", "clone", "empty")


def source_kind(source: dict) -> str:
    """The kind of a source spec, or 'invalid' when it names both a file and
    a storage path or nothing known."""
    has_file = "local_path" in source
    has_path = "storage_path" in source or "s3_path" in source
    if has_file and has_path:
        return "invalid"
    if has_file:
        return "local_path"
    if has_path:
        return "storage_path"
    if "clone" in source:
        return "clone"
    if "schema" in source and len(source) == 1:
        return "empty"
    return "invalid"


def create_table_dry_run(lake: Lake, source: dict, uploads: DataFrame | None = None,
                         upload_schema: str | None = None) -> DataFrame:
    """What :func:`create_table` would load, writing no files and no catalog
    entry: one row per column with its type, rows, nulls and malformed rows."""
    from tidepool.plans.inventory import describe_frame
    kind = source_kind(source)
    spark = lake.spark
    if kind == "invalid":
        raise ValueError(f"invalid table source {sorted(source)}")
    if kind == "local_path" and uploads is not None:
        from tidepool.plans.uploads import dry_run_report
        lines = uploads.where(F.col("file_path") == source["local_path"])
        rep = dry_run_report(lines, upload_schema or source.get("schema"))
        return rep.select("column_name", F.lower("column_type").alias("data_type"), F.col("records").alias("rows"),
                          "nulls", "malformed")
    if kind == "local_path":
        return ingest_dry_run(spark, source["local_path"], source["schema"])
    if kind == "storage_path":
        df = spark.read.parquet(source.get("storage_path") or source["s3_path"])
    elif kind == "clone":
        df = lake.read(*source["clone"])
    else:
        schema = StructType.fromDDL(source["schema"]) if isinstance(source["schema"], str) else source["schema"]
        df = spark.createDataFrame([], schema)
    return describe_frame(df, "").select("column_name", "data_type", "rows", "nulls",
                                         F.lit(0).cast("long").alias("malformed"))


def create_table(lake: Lake, dataset: str, table: str, source: dict, zone: str | None = None,
                 details: dict | None = None, groups: list[str] | None = None,
                 uploads: DataFrame | None = None, upload_schema: str | None = None) -> str:
    """Create a table from a source spec: ``{"local_path": p}`` (an uploaded
    CSV file; from ``uploads`` lines when given), ``{"storage_path": p}``
    (registered in place), ``{"clone": (dataset, table[, groups])}`` or
    ``{"schema": ddl}`` (empty).  A spec naming both a file and a path, or no
    known kind, raises ValueError and creates nothing."""
    kind = source_kind(source)
    if kind == "invalid":
        raise ValueError(f"invalid table source {sorted(source)}: name exactly one of "
                         "local_path, storage_path, clone or schema")
    if kind == "local_path":
        if uploads is not None:
            from tidepool.plans.uploads import upload_file
            return upload_file(lake, uploads, source["local_path"], dataset, table,
                               upload_schema or source.get("schema"), zone, details, groups=groups)
        return ingest_file(lake, source["local_path"], dataset, table, source.get("schema"), zone,
                           details, groups)
    if kind == "storage_path":
        return register_table(lake, dataset, table, source.get("storage_path") or source["s3_path"],
                              zone, details, groups)
    if kind == "clone":
        name = clone_table(lake, tuple(source["clone"]), (dataset, table, groups))
        lake.set_properties(dataset, table, zone, details, groups)
        return name
    return create_empty_table(lake, dataset, table, source["schema"], zone, details, groups)


def read_csv_union(spark: SparkSession, paths: list[str], null_value: str | None = None) -> DataFrame:
    """CSV files of one table, unioned by header name: files sharing a header
    are read by one scan; columns appear in first-seen order.  A column is
    typed where all files agree on its type; it stays text where they don't,
    or where a number has leading zeros, as codes do.  Lines may end in LF or
    CRLF; in CRLF files, line breaks inside fields become LF."""
    groups: dict[str, list[str]] = {}
    for p in sorted(paths):
        groups.setdefault(fs.first_line(spark, p), []).append(p)

    def options(header: str) -> dict:
        found = csv_options(null_value)
        if header.endswith("\r"):
            del found["lineSep"]
        return found

    inferred = {h: spark.read.options(**options(h), inferSchema=True).csv(g).schema for h, g in groups.items()}
    texts = union_all([spark.read.options(**options(h)).csv(g) for h, g in groups.items()])
    coded = texts.agg(*[F.max(F.col(quote(c)).rlike("^[+-]?0[0-9]")).alias(c) for c in texts.columns]).first()

    def kind(column: str) -> DataType:
        found, *others = {s[column].dataType for s in inferred.values() if column in s.names}
        return StringType() if others or isinstance(found, NumericType) and coded[column] else found

    return union_all([spark.read.options(**options(h)).schema(
        StructType([StructField(c, kind(c)) for c in inferred[h].names])).csv(g) for h, g in groups.items()])


def ingest_directory(lake: Lake, dataset: str, root: str, table_details: dict | None = None,
                     groups: list[str] | None = None, null_value: str | None = None) -> DataFrame:
    """Build a dataset from a directory tree: each top-level file or folder is
    one table named by its stem (CSV read recursively, or Parquet); anything
    else is reported as skipped.  No file name is reserved."""
    spark = lake.spark
    files = [p for p in fs.list_files(spark, root) if not p.rsplit("/", 1)[-1].startswith(("_", "."))]
    base = fs.qualify(spark, root).rstrip("/") + "/"
    entries: dict[str, list[str]] = {}
    for p in files:
        rel = p[len(base):] if p.startswith(base) else p.rsplit("/", 1)[-1]
        entries.setdefault(rel.split("/", 1)[0], []).append(p)
    details = table_details or {}
    report = []
    for entry, paths in sorted(entries.items()):
        csvs = [p for p in paths if p.lower().endswith(".csv")]
        parquets = [p for p in paths if p.lower().endswith(".parquet")]
        name = stem(entry)
        if csvs and not parquets:
            df = read_csv_union(spark, csvs, null_value)
            kind = "csv"
        elif parquets and not csvs:
            df = spark.read.option("recursiveFileLookup", "true").parquet(f"{base}{entry}")
            kind = "parquet"
        else:
            report.append((entry, None, "skipped", len(paths)))
            continue
        lake.write_table(df, dataset, name, groups, mode="error", details=details.get(name))
        report.append((entry, name, kind, len(paths)))
    return spark.createDataFrame(report, "entry STRING, table_name STRING, kind STRING, files INT")
