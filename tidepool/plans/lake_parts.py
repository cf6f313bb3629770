"""Lake inventory from the part-file manifest: latest parts, storage,
schema drift, retention, merged schemas, row ordinals and dataset search.

A table is (dataset, table_name).  Windows here are partitioned by table or
table snapshot and hold one row per part file or column, which is metadata:
bounded by the parts of one table, never by the rows they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.sources import given

TABLE = ["dataset", "table_name"]
COLUMNS_SCHEMA = "array<struct<name:string,type:string>>"
WIDENING = {frozenset(["bigint", "double"]): "double"}
NUMERIC = ["tinyint", "smallint", "int", "bigint", "float", "double", "decimal"]


def _with_latest(parts: DataFrame) -> DataFrame:
    return parts.withColumn("_latest", F.max("snapshot").over(Window.partitionBy(*TABLE)))


def _in_latest() -> F.Column:
    return F.col("_latest").isNull() | (F.col("snapshot") == F.col("_latest"))


def latest_parts_manifest(parts: DataFrame) -> DataFrame:
    return (_with_latest(parts).where(_in_latest())
            .select("part_path", "dataset", "table_name", "snapshot", "part_index", "row_count"))


def table_storage_summary(parts: DataFrame) -> DataFrame:
    p = _with_latest(parts)
    one_zone = (F.countDistinct("zone") == 1) & (F.count("zone") == F.count(F.lit(1)))
    return p.groupBy(*TABLE).agg(
        F.when(one_zone, F.first("zone", ignorenulls=True)).alias("zone"),
        F.countDistinct("snapshot").alias("snapshots"),
        F.max("snapshot").alias("latest_snapshot"),
        F.count(F.lit(1)).alias("parts"),
        F.coalesce(F.sum(F.when(_in_latest(), F.col("row_count"))), F.lit(0)).cast("long").alias("latest_rows"),
        F.sum("byte_size").cast("long").alias("total_bytes"))


def snapshot_retention_plan(parts: DataFrame, keep: int = 3) -> DataFrame:
    snaps = parts.where(F.col("snapshot").isNotNull()).select(*TABLE, "snapshot").distinct()
    ranked = snaps.withColumn("_rank", F.dense_rank().over(
        Window.partitionBy(*TABLE).orderBy(F.col("snapshot").desc())))
    old = ranked.where(F.col("_rank") > keep).drop("_rank")
    return parts.join(old, [*TABLE, "snapshot"]).select("part_path", "dataset", "table_name", "snapshot",
                                                       "byte_size")


def _columns(parts: DataFrame) -> DataFrame:
    """One row per (part, column) with the column's position in its part."""
    return parts.select("*", F.posexplode(F.from_json("columns_json", COLUMNS_SCHEMA)).alias("_pos", "_c")) \
        .select("*", F.col("_c.name").alias("column_name"), F.col("_c.type").alias("column_type")).drop("_c")


def resolve_type(types: F.Column) -> F.Column:
    """The type a union by name gives a column seen with ``types`` (a sorted
    array of distinct type names): the type itself if all parts agree, double
    for bigint with double, string for any other mix."""
    expr = F.when(F.size(types) == 1, types[0])
    for combo, result in WIDENING.items():
        expr = expr.when(F.array_sort(F.array(*[F.lit(t) for t in sorted(combo)])) == types, F.lit(result))
    return expr.otherwise(F.lit("string"))


def union_parts_schema(parts: DataFrame) -> DataFrame:
    order = Window.partitionBy(*TABLE).orderBy(F.col("snapshot").asc_nulls_first(), "part_index", "part_path")
    ranked = parts.withColumn("_part_rank", F.row_number().over(order))
    totals = parts.groupBy(*TABLE).agg(F.count(F.lit(1)).alias("_parts"))
    cols = _columns(ranked)
    per = cols.groupBy(*TABLE, "column_name").agg(
        F.min(F.struct("_part_rank", "_pos")).alias("_first"),
        F.array_sort(F.collect_set("column_type")).alias("_types"),
        F.countDistinct("part_path").alias("parts_with"))
    pos = Window.partitionBy(*TABLE).orderBy("_first")
    return (per.join(totals, TABLE)
            .select(*TABLE, "column_name", F.row_number().over(pos).cast("int").alias("position"),
                    resolve_type(F.col("_types")).alias("resolved_type"), "parts_with",
                    (F.col("_parts") - F.col("parts_with")).alias("parts_without")))


def row_ordinal_offsets(parts: DataFrame) -> DataFrame:
    group = Window.partitionBy(*TABLE, "snapshot")
    order = group.orderBy(F.col("part_index").cast("long"), "part_path")
    before = F.coalesce(F.sum("row_count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return parts.select(
        "part_path", before.cast("long").alias("first_row"),
        (before + F.col("row_count") - 1).cast("long").alias("last_row"),
        F.sum("row_count").over(group).cast("long").alias("table_rows"))


def schema_drift_report(parts: DataFrame) -> DataFrame:
    snapped = parts.where(F.col("snapshot").isNotNull())
    names = (_columns(snapped).groupBy(*TABLE, "snapshot", "column_name")
             .agg(F.array_sort(F.collect_set("column_type")).alias("_types")))
    seq = snapped.select(*TABLE, "snapshot").distinct().withColumn(
        "previous_snapshot", F.lag("snapshot").over(Window.partitionBy(*TABLE).orderBy("snapshot")))
    seq = seq.where(F.col("previous_snapshot").isNotNull())
    cur = names.join(seq, [*TABLE, "snapshot"]).select(
        *TABLE, "snapshot", "previous_snapshot", "column_name", F.col("_types").alias("_now"))
    prev = names.join(seq.select(*TABLE, F.col("snapshot").alias("_next"),
                                 F.col("previous_snapshot").alias("snapshot")), [*TABLE, "snapshot"]).select(
        *TABLE, F.col("_next").alias("snapshot"), F.col("snapshot").alias("previous_snapshot"),
        "column_name", F.col("_types").alias("_before"))
    j = cur.join(prev, [*TABLE, "snapshot", "previous_snapshot", "column_name"], "full_outer")
    kind = (F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed")
            .when(F.col("_now") != F.col("_before"), "retyped"))
    j = j.withColumn("_kind", kind)

    def names_of(k):
        return F.array_sort(F.collect_list(F.when(F.col("_kind") == k, F.col("column_name"))))

    out = j.groupBy(*TABLE, "snapshot", "previous_snapshot").agg(
        names_of("added").alias("added"), names_of("removed").alias("removed"),
        names_of("retyped").alias("retyped"))
    return out.where((F.size("added") + F.size("removed") + F.size("retyped")) > 0)


def list_datasets(parts: DataFrame, search: str = "") -> DataFrame:
    p = parts.withColumn("groups_path", F.array_join("groups", "/"))
    if search:
        p = p.where(F.instr(F.lower(F.col("dataset")), search.lower()) > 0)
    return p.groupBy("groups_path", "dataset").agg(
        F.countDistinct("table_name").alias("tables"), F.count(F.lit(1)).alias("parts"),
        F.sum("row_count").cast("long").alias("rows"), F.sum("byte_size").cast("long").alias("bytes"),
        F.max("written_at").alias("last_written"))


# -- jobs --------------------------------------------------------------------
def _parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return given.read(spark, tables_dir, "lake_parts")


def latest_parts_manifest_job(spark, tables_dir):
    return latest_parts_manifest(_parts(spark, tables_dir))


def table_storage_summary_job(spark, tables_dir):
    return table_storage_summary(_parts(spark, tables_dir))


def snapshot_retention_plan_job(spark, tables_dir):
    return snapshot_retention_plan(_parts(spark, tables_dir))


def union_parts_schema_job(spark, tables_dir):
    return union_parts_schema(_parts(spark, tables_dir))


def row_ordinal_offsets_job(spark, tables_dir):
    return row_ordinal_offsets(_parts(spark, tables_dir))


def schema_drift_report_job(spark, tables_dir):
    return schema_drift_report(_parts(spark, tables_dir))


def list_datasets_job(spark, tables_dir, search: str = ""):
    return list_datasets(_parts(spark, tables_dir), search)


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
LATEST_PARTS_SQL = """
SELECT part_path, dataset, table_name, snapshot, part_index, row_count
FROM (SELECT *, max(snapshot) OVER (PARTITION BY dataset, table_name) AS latest FROM lake_parts)
WHERE latest IS NULL OR snapshot = latest
"""

TABLE_STORAGE_SQL = """
WITH p AS (SELECT *, max(snapshot) OVER (PARTITION BY dataset, table_name) AS latest FROM lake_parts)
SELECT dataset, table_name,
       CASE WHEN count(DISTINCT zone) = 1 AND count(zone) = count(*) THEN min(zone) END AS zone,
       count(DISTINCT snapshot) AS snapshots, max(snapshot) AS latest_snapshot, count(*) AS parts,
       CAST(coalesce(sum(row_count) FILTER (WHERE latest IS NULL OR snapshot = latest), 0) AS BIGINT) AS latest_rows,
       CAST(sum(byte_size) AS BIGINT) AS total_bytes
FROM p GROUP BY 1, 2
"""

RETENTION_PLAN_SQL = """
WITH s AS (SELECT dataset, table_name, snapshot,
                  dense_rank() OVER (PARTITION BY dataset, table_name ORDER BY snapshot DESC) AS rk
           FROM (SELECT DISTINCT dataset, table_name, snapshot FROM lake_parts WHERE snapshot IS NOT NULL))
SELECT p.part_path, p.dataset, p.table_name, p.snapshot, p.byte_size
FROM lake_parts p JOIN s USING (dataset, table_name, snapshot) WHERE s.rk > 3
"""

ROW_ORDINAL_OFFSETS_SQL = """
SELECT part_path,
       CAST(coalesce(sum(row_count) OVER w - row_count, 0) AS BIGINT) AS first_row,
       CAST(coalesce(sum(row_count) OVER w - row_count, 0) + row_count - 1 AS BIGINT) AS last_row,
       CAST(sum(row_count) OVER (PARTITION BY dataset, table_name, snapshot) AS BIGINT) AS table_rows
FROM lake_parts
WINDOW w AS (PARTITION BY dataset, table_name, snapshot ORDER BY part_index, part_path
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

UNION_SCHEMA_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY dataset, table_name
                                        ORDER BY snapshot NULLS FIRST, part_index, part_path) AS prank
           FROM lake_parts),
t AS (SELECT dataset, table_name, count(*) AS n FROM lake_parts GROUP BY 1, 2),
c AS (SELECT r.dataset, r.table_name, r.prank, r.part_path, c.pos, c.col.name AS column_name, c.col.type AS column_type
      FROM r, LATERAL (SELECT unnest(from_json(r.columns_json, '[{{"name":"VARCHAR","type":"VARCHAR"}}]')) AS col,
                              generate_subscripts(from_json(r.columns_json, '[{{"name":"VARCHAR","type":"VARCHAR"}}]'), 1) AS pos) c),
g AS (SELECT dataset, table_name, column_name, min((prank, pos)) AS first_seen,
             list_sort(list_distinct(list(column_type))) AS types, count(DISTINCT part_path) AS parts_with
      FROM c GROUP BY 1, 2, 3)
SELECT g.dataset, g.table_name, g.column_name,
       CAST(row_number() OVER (PARTITION BY g.dataset, g.table_name ORDER BY first_seen) AS INTEGER) AS position,
       CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['bigint', 'double'] THEN 'double' ELSE 'string' END
         AS resolved_type,
       parts_with, t.n - parts_with AS parts_without
FROM g JOIN t USING (dataset, table_name)
"""

SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT p.dataset, p.table_name, p.snapshot, x.col.name AS column_name, x.col.type AS column_type
           FROM lake_parts p, LATERAL (SELECT unnest(from_json(p.columns_json,
                                        '[{"name":"VARCHAR","type":"VARCHAR"}]')) AS col) x
           WHERE p.snapshot IS NOT NULL),
names AS (SELECT dataset, table_name, snapshot, column_name, list_sort(list_distinct(list(column_type))) AS types
          FROM c GROUP BY 1, 2, 3, 4),
seq AS (SELECT dataset, table_name, snapshot,
               lag(snapshot) OVER (PARTITION BY dataset, table_name ORDER BY snapshot) AS previous_snapshot
        FROM (SELECT DISTINCT dataset, table_name, snapshot FROM lake_parts WHERE snapshot IS NOT NULL)),
pairs AS (SELECT * FROM seq WHERE previous_snapshot IS NOT NULL),
cur AS (SELECT p.dataset, p.table_name, p.snapshot, p.previous_snapshot, n.column_name, n.types
        FROM pairs p JOIN names n ON n.dataset = p.dataset AND n.table_name = p.table_name AND n.snapshot = p.snapshot),
prev AS (SELECT p.dataset, p.table_name, p.snapshot, p.previous_snapshot, n.column_name, n.types
         FROM pairs p JOIN names n ON n.dataset = p.dataset AND n.table_name = p.table_name
                                 AND n.snapshot = p.previous_snapshot),
j AS (SELECT coalesce(cur.dataset, prev.dataset) AS dataset, coalesce(cur.table_name, prev.table_name) AS table_name,
             coalesce(cur.snapshot, prev.snapshot) AS snapshot,
             coalesce(cur.previous_snapshot, prev.previous_snapshot) AS previous_snapshot,
             coalesce(cur.column_name, prev.column_name) AS column_name,
             CASE WHEN prev.types IS NULL THEN 'added' WHEN cur.types IS NULL THEN 'removed'
                  WHEN cur.types <> prev.types THEN 'retyped' END AS kind
      FROM cur FULL OUTER JOIN prev ON cur.dataset = prev.dataset AND cur.table_name = prev.table_name
                                   AND cur.snapshot = prev.snapshot AND cur.column_name = prev.column_name),
agg AS (SELECT dataset, table_name, snapshot, previous_snapshot,
               list_sort(coalesce(list(column_name) FILTER (WHERE kind = 'added'), []::VARCHAR[])) AS added,
               list_sort(coalesce(list(column_name) FILTER (WHERE kind = 'removed'), []::VARCHAR[])) AS removed,
               list_sort(coalesce(list(column_name) FILTER (WHERE kind = 'retyped'), []::VARCHAR[])) AS retyped
        FROM j GROUP BY 1, 2, 3, 4)
SELECT * FROM agg WHERE len(added) + len(removed) + len(retyped) > 0
"""

LIST_DATASETS_SQL = """
SELECT array_to_string(groups, '/') AS groups_path, dataset, count(DISTINCT table_name) AS tables,
       count(*) AS parts, CAST(sum(row_count) AS BIGINT) AS rows, CAST(sum(byte_size) AS BIGINT) AS bytes,
       max(written_at) AS last_written
FROM lake_parts WHERE position(lower('{search}') IN lower(dataset)) > 0 GROUP BY 1, 2
"""
