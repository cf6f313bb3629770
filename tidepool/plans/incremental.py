"""Incremental batch loads with a stored high-water mark.

Each run reads the source rows received after the last committed mark, up to
its own cut point, merges them into the clean events table by touch_id
(first arrival wins, event name normalised), and then commits the new mark
in the run log.  A run that stops before its commit is simply repeated: the
merge is idempotent, so nothing committed is repeated in effect and nothing
is appended twice."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.functions.columns import norm_event_name
from tidepool.operators.keyed import KeyedTable
from tidepool.plans.touchpoints import EVENT_COLUMNS

RUNS_SCHEMA = "run_id BIGINT, high_water_mark TIMESTAMP_NTZ, rows_read BIGINT, committed_at TIMESTAMP_NTZ"


def events_table(spark: SparkSession, path: str) -> KeyedTable:
    """Clean events keyed by touch_id: the first delivery of each."""
    return KeyedTable(spark, path, ["touch_id"], [F.col("received_at").asc()])


def last_mark(spark: SparkSession, runs_path: str):
    if not fs.exists(spark, runs_path):
        return None, 0
    runs = spark.read.parquet(runs_path).agg(F.max("high_water_mark").alias("m"), F.max("run_id").alias("r"))
    row = runs.first()
    return row["m"], int(row["r"] or 0)


def load_range(spark: SparkSession, source: DataFrame, target_path: str, after, upto) -> tuple[int, object]:
    """Merge source rows with ``after < received_at <= upto`` into the target;
    returns (rows read, new mark)."""
    rows = source
    if after is not None:
        rows = rows.where(F.col("received_at") > F.lit(after).cast("timestamp_ntz"))
    if upto is not None:
        rows = rows.where(F.col("received_at") <= F.lit(upto).cast("timestamp_ntz"))
    rows = rows.select(*EVENT_COLUMNS).withColumn("event_name", norm_event_name("event_name")).checkpoint()
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("m")).first()
    if stats["n"]:
        events_table(spark, target_path).merge(rows, stats["n"])
    mark = upto if upto is not None else (stats["m"] or after)
    return int(stats["n"]), mark


def commit(spark: SparkSession, runs_path: str, run_id: int, mark, rows_read: int) -> None:
    if isinstance(mark, str):
        mark = datetime.fromisoformat(mark)
    rec = spark.createDataFrame([(run_id, mark, rows_read, datetime.now())], RUNS_SCHEMA)
    rec.write.mode("append").parquet(runs_path)


def incremental_run(spark: SparkSession, source: DataFrame, target_path: str, runs_path: str,
                    upto=None) -> int:
    """One run: load everything received since the last committed mark up to
    ``upto`` (everything when None), then commit.  Returns the run id."""
    after, last_id = last_mark(spark, runs_path)
    n, mark = load_range(spark, source, target_path, after, upto)
    commit(spark, runs_path, last_id + 1, mark, n)
    return last_id + 1


def read_events(spark: SparkSession, target_path: str) -> DataFrame:
    return events_table(spark, target_path).read().select(*EVENT_COLUMNS)
