"""Streaming jobs fed from made-up files, stopped and restarted."""

import datetime as dt
import os

from tidepool.plans.incremental import read_events
from tidepool.plans.touchpoints import dedup_touchpoints, sessionize_touchpoints

T0 = dt.datetime(2024, 1, 1, 10)
SCHEMA = ("touch_id BIGINT, customer_id BIGINT, anonymous_id STRING, channel STRING, event_name STRING, "
          "event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, campaign_id BIGINT, page_url STRING, "
          "user_agent STRING, value DOUBLE, properties STRING")


def ev(i, visitor, minutes, recv_minutes=None, name=" Page_View "):
    t = T0 + dt.timedelta(minutes=minutes)
    r = T0 + dt.timedelta(minutes=recv_minutes if recv_minutes is not None else minutes)
    return (i, None, visitor, "web", name, t, r, None, None, None, None, None)


def test_incremental_runs_resume_after_an_uncommitted_run(spark, scratch):
    from tidepool.plans import incremental
    rows = [ev(1, "a", 0), ev(2, "a", 10), ev(2, "a", 10, 14), ev(3, "b", 300), ev(4, "b", 100, 600)]
    source = spark.createDataFrame(rows, SCHEMA)
    target, runs = f"{scratch}/events", f"{scratch}/runs"
    cut = T0 + dt.timedelta(minutes=200)
    incremental.incremental_run(spark, source, target, runs, cut)
    after, last = incremental.last_mark(spark, runs)
    assert (after, last) == (cut, 1)
    incremental.load_range(spark, source, target, after, None)  # stopped before its commit
    incremental.incremental_run(spark, source, target, runs, None)
    got = sorted((r.touch_id, r.received_at, r.event_name) for r in incremental.read_events(spark, target).collect())
    assert got == [(1, T0, "page_view"), (2, T0 + dt.timedelta(minutes=10), "page_view"),
                   (3, T0 + dt.timedelta(minutes=300), "page_view"), (4, T0 + dt.timedelta(minutes=600), "page_view")]
    assert incremental.last_mark(spark, runs)[1] == 2
