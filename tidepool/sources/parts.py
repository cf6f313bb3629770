"""Multi-part tables: read every part file as one result, unioned by column
name, and optionally number the rows 0..n-1 in part order.

Parts are ``<table>.<i>.parquet`` files ordered by the number ``i``
(2 before 10), else by path.  Spark tasks read the parts' footers; parts with
the same columns are read by one scan, so there is one scan per distinct
layout, never one per file.  Row ordinals come from each file's
``_metadata.row_index`` plus the row counts of all earlier parts, a table of
one row per part, so no window ever sees the data rows."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote as escaped

import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType, StringType, StructField, StructType)

from tidepool import fs
from tidepool.lake import quote

INDEX_COLUMN = re.compile(r"^__index_level_\d+__$")
INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
FRACTIONAL = (FloatType, DoubleType, DecimalType)


def part_number(path: str) -> int | None:
    m = re.search(r"\.(\d+)\.parquet$", path)
    return int(m.group(1)) if m else None


def order_parts(paths: list[str]) -> list[str]:
    """Numeric part order (``t.2`` before ``t.10``), else by path."""
    return sorted(paths, key=lambda p: (part_number(p) is None, part_number(p) or 0, p))


def widen(a: DataType, b: DataType) -> DataType:
    """The type a union by name gives two types: integers widen to the wider
    integer, decimals to one that holds both (string where that takes over 38 digits), integer with
    fractional gives double, a number with anything else gives string."""
    if a == b:
        return a
    if isinstance(a, INTEGRAL) and isinstance(b, INTEGRAL):
        order = [ByteType, ShortType, IntegerType, LongType]
        return max((a, b), key=lambda t: [order.index(type(t))][0])
    if isinstance(a, DecimalType) and isinstance(b, DecimalType):
        scale = max(a.scale, b.scale)
        digits = scale + max(a.precision - a.scale, b.precision - b.scale)
        return DecimalType(digits, scale) if digits <= 38 else StringType()
    if isinstance(a, INTEGRAL + FRACTIONAL) and isinstance(b, INTEGRAL + FRACTIONAL):
        return DoubleType()
    return StringType()


def merged_schema(schemas: list[StructType]) -> StructType:
    """Columns in first-seen order, types widened across parts."""
    fields: dict[str, DataType] = {}
    for s in schemas:
        for f in s.fields:
            if INDEX_COLUMN.match(f.name):
                continue
            fields[f.name] = widen(fields[f.name], f.dataType) if f.name in fields else f.dataType
    return StructType([StructField(n, t, True) for n, t in fields.items()])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            src = df.schema[f.name].dataType
            c = F.col(quote(f.name))
            if src != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def list_parts(spark: SparkSession, folder: str, table: str | None = None) -> list[str]:
    paths = [p for p in fs.list_files(spark, folder) if p.endswith(".parquet")]
    if table:
        paths = [p for p in paths if re.search(rf"/{re.escape(table)}\.\d+\.parquet$", p)]
    return order_parts(paths)


def read_footer(path: str) -> tuple[str | None, list[str]]:
    """The columns of a Parquet file as a text to compare files by, and which of them are
    nanosecond timestamps; (None, []) for storage that can only be read through Spark."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow.fs import FileSystem
    uri = re.sub("^file:/+", "file:///", re.sub("^s3a:", "s3:", escaped(path, safe=":/@")))
    try:
        storage, name = FileSystem.from_uri(uri)
        with storage.open_input_file(name) as file:
            footer = pq.read_metadata(file)
    except (OSError, pa.ArrowException):
        return None, []
    written_by_spark = (footer.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"")
    columns = [footer.schema.column(i) for i in range(footer.num_columns)]
    layout = [f"{c.path} {c.physical_type} {c.length} {c.logical_type} {c.max_definition_level} "
              f"{c.max_repetition_level}" for c in columns]
    nanos = [c.path for c in columns if c.path == c.name and "nanoseconds" in str(c.logical_type)]
    return "\n".join([written_by_spark.decode(), *layout]), nanos


def part_layouts(spark: SparkSession, paths: list[str], per_task: int = 256) -> dict[str, tuple[list[str], list[str]]]:
    """The parts grouped by equal columns, as (paths, nanosecond columns) in part order.  One Spark
    job reads all footers.  A part whose footer no task can read is a group by itself."""

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(16) as pool:
            for batch in batches:
                found = pool.map(read_footer, batch["path"])
                yield pd.DataFrame([(n, *f) for n, f in zip(batch["part"], found)], columns=["part", "layout", "nanos"])

    full = [p if re.match("[a-z][a-z0-9+.-]*:", p) else fs.qualify(spark, p) for p in paths]
    tasks = -(-len(paths) // per_task)
    rows = (spark.createDataFrame(list(enumerate(full)), "part INT, path STRING").repartition(tasks, "part")
            .mapInPandas(footers, "part INT, layout STRING, nanos ARRAY<STRING>").collect())
    groups: dict[str, tuple[list[str], list[str]]] = {}
    for r in sorted(rows, key=lambda r: r.part):
        key = paths[r.part] if r.layout is None else r.layout
        groups.setdefault(key, ([], list(r.nanos)))[0].append(paths[r.part])
    return groups


def nanosecond_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads nanosecond timestamps, which Spark
    otherwise refuses, as longs.  The caller's own session stays as it is."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    other.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return other


def union_parts(spark: SparkSession, paths: list[str], schema: StructType | None = None,
                with_file: bool = False) -> DataFrame:
    """UNION ALL BY NAME of the parts: duplicates kept, missing columns null,
    numbers widened.  With ``with_file``, adds ``_file`` and ``_row_index``."""
    if not paths:
        if schema is None:
            raise ValueError("no parts and no schema")
        return spark.createDataFrame([], schema)
    groups = list(part_layouts(spark, paths).values())
    readers = [(nanosecond_session(spark) if nanos else spark).read for _, nanos in groups]
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(inheritable_thread_target(spark)(
            lambda reader, group: reader.parquet(group[0][0]).schema), readers, groups))
    alike: dict[tuple, list[str]] = {}
    for (found, nanos), columns in zip(groups, schemas):
        alike.setdefault((columns.json(), *nanos), []).extend(found)
    scans = []
    for (columns, *nanos), group in alike.items():
        scan = ((nanosecond_session(spark) if nanos else spark).read
                .schema(StructType.fromJson(json.loads(columns))).parquet(*group))
        since_1970 = "timestampadd(MICROSECOND, {} div 1000, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
        file = [F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.row_index").alias("_row_index")] if with_file else []
        scans.append(scan.select(*[F.expr(since_1970.format(quote(c))).alias(c) if c in nanos else F.col(quote(c))
                                   for c in scan.columns], *file))
    target = merged_schema([StructType([f for f in s.schema.fields if f.name not in ("_file", "_row_index")])
                            if with_file else s.schema for s in scans])
    if with_file:
        target = target.add("_file", "string").add("_row_index", "long")
    out = conform(spark.range(0).select(), target)  # makes the result belong to the caller's session
    for scan in scans:
        out = out.unionByName(conform(scan, target))
    return out


def with_row_ordinal(spark: SparkSession, paths: list[str], df: DataFrame, out: str = "ordinal") -> DataFrame:
    """Number rows 0..n-1 in part order, then row order within each part.
    ``df`` must carry ``_file`` and ``_row_index`` (see :func:`union_parts`)."""
    order = {fs.uri(spark, p): i for i, p in enumerate(order_parts(paths))}
    rank = spark.createDataFrame(list(order.items()), "_file STRING, _part INT")
    counts = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = (rank.join(counts, "_file", "left").fillna(0, ["_rows"])
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_file", "_offset"))
    ordered = df.join(offsets, "_file")
    cols = [c for c in df.columns if c not in ("_file", "_row_index")]
    return ordered.select((F.col("_offset") + F.col("_row_index")).cast("long").alias(out), *cols)


def read_table_frame(spark: SparkSession, folder: str, table: str, ordinal: bool = True) -> DataFrame:
    """All rows of ``<folder>/<table>.<i>.parquet`` as one frame, unioned by
    name, with an ``ordinal`` column when asked."""
    paths = list_parts(spark, folder, table)
    df = union_parts(spark, paths, with_file=ordinal)
    return with_row_ordinal(spark, paths, df) if ordinal else df
