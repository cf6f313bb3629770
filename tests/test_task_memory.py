"""Rows are dealt by key before they are sorted, so that a task never sorts a whole input file."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators import keyed
from tidepool.plans.touchpoints import dedup_touchpoints
from tidepool.sources import given


def sorts_before_exchange(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.index("Exchange"):].count("Sort ")


@pytest.mark.parametrize("with_deliveries", [True, False])
def test_events_are_dealt_before_they_are_sorted(spark, sf0001, with_deliveries):
    events = dedup_touchpoints(given.read(spark, sf0001, "touchpoints"), with_deliveries)
    assert sorts_before_exchange(events) == 0


def test_merged_rows_are_dealt_before_they_are_sorted(spark, scratch, monkeypatch):
    table, written = keyed.KeyedTable(spark, f"{scratch}/t", ["id"], [F.col("at")]), []
    write = table._write
    monkeypatch.setattr(table, "_write", lambda rows, *rest, **more: written.append(rows) or write(rows, *rest, **more))
    spark.range(9).write.parquet(f"{scratch}/rows")
    for at in (2, 1):
        table.merge(spark.read.parquet(f"{scratch}/rows").withColumn("at", F.lit(at) + F.col("id")))
    assert [sorts_before_exchange(df) for df in (*written, table.read())] == [0, 0, 0]
    assert {(r.id, r.at) for r in table.read().collect()} == {(i, i + 1) for i in range(9)}


def test_large_merges_and_reads_use_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 10)
    table, written = keyed.KeyedTable(spark, f"{scratch}/t", ["id"], [F.col("at")]), []
    write = table._write
    monkeypatch.setattr(table, "_write", lambda rows, *rest, **more: written.append(rows) or write(rows, *rest, **more))
    for at in (2, 1):
        table.merge(spark.range(200).withColumn("at", F.lit(at)), 200)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (*written, table.read())]
    assert [tasks in plan for tasks, plan in zip((", 20)", ", 20)", ", 40)"), plans)] == [True] * 3
    assert {(r.id, r.at) for r in table.read().collect()} == {(i, 1) for i in range(200)}
