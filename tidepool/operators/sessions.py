"""Gap-based sessionization that does not depend on an even spread of
visitors.

A session ends when more than ``gap`` passes without an event.  A plain
``lag`` over a window partitioned by visitor sends every event of a visitor to
one task, which fails when one visitor (a monitoring login, say) holds a large
share of all rows.  Instead events are first cut into time buckets exactly
``gap`` wide.  Two events of the same bucket are less than ``gap`` apart, so a
session can only start at the first event of a bucket, and it does so exactly
when that event is more than ``gap`` after the last event of the visitor's
previous non-empty bucket.  So:

1. aggregate events per (visitor, bucket) -- a hash aggregate with map-side
   partial aggregation, so a hot visitor is spread over its buckets;
2. number sessions with a window over the bucket summaries of each visitor,
   whose size is bounded by time span / gap, not by the number of events;
3. aggregate the bucket summaries per (visitor, session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import MICROS_PER_SECOND, epoch_micros


def bucket_summaries(events: DataFrame, visitor: str = "anonymous_id", ts: str = "event_time",
                     tiebreak: str = "touch_id", gap_seconds: int = 1800,
                     customer: str | None = "customer_id", channel: str | None = "channel",
                     flags: dict | None = None) -> DataFrame:
    """One row per (visitor, bucket) with what sessions are built from."""
    gap_us = gap_seconds * MICROS_PER_SECOND
    flags = flags or {}
    ev = events.select(
        F.col(visitor).alias("_visitor"), F.col(ts).alias("_ts"),
        F.col(tiebreak).alias("_tb"),
        *([F.col(customer).alias("_cust")] if customer else []),
        *([F.col(channel).alias("_chan")] if channel else []),
        *[F.coalesce(cond, F.lit(False)).cast("int").alias(f"_f_{name}") for name, cond in flags.items()],
    ).withColumn("_us", epoch_micros("_ts"))
    ev = ev.withColumn("_bucket", F.floor(F.col("_us") / F.lit(gap_us)))
    aggs = [
        F.min("_ts").alias("b_start"), F.max("_ts").alias("b_end"),
        F.min("_us").alias("b_start_us"), F.max("_us").alias("b_end_us"),
        F.count(F.lit(1)).alias("b_events"),
    ]
    if customer:
        aggs.append(F.min("_cust").alias("b_customer"))
    if channel:
        aggs.append(F.min_by("_chan", F.struct("_us", "_tb")).alias("b_first_channel"))
    aggs += [F.max(f"_f_{name}").alias(f"b_f_{name}") for name in flags]
    return ev.groupBy("_visitor", "_bucket").agg(*aggs)


def sessions_from_buckets(buckets: DataFrame, visitor: str = "anonymous_id",
                          gap_seconds: int = 1800, customer: str | None = "customer_id",
                          channel: str | None = "channel", flags: list[str] | None = None,
                          id_sep: str = "#") -> DataFrame:
    """Sessions from bucket summaries (see :func:`bucket_summaries`)."""
    gap_us = gap_seconds * MICROS_PER_SECOND
    w = Window.partitionBy("_visitor").orderBy("_bucket")
    prev_end = F.lag("b_end_us").over(w)
    starts = (prev_end.isNull() | ((F.col("b_start_us") - prev_end) > F.lit(gap_us))).cast("int")
    numbered = buckets.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    aggs = [
        F.min("b_start").alias("session_start"), F.max("b_end").alias("session_end"),
        F.sum("b_events").alias("events"),
    ]
    if customer:
        aggs.append(F.min("b_customer").alias(customer))
    if channel:
        aggs.append(F.min_by("b_first_channel", "_bucket").alias(f"first_{channel}"))
    aggs += [(F.max(f"b_f_{name}") == 1).alias(name) for name in (flags or [])]
    out = numbered.groupBy("_visitor", "_session").agg(*aggs)
    out = out.select(
        F.concat(F.col("_visitor"), F.lit(id_sep), F.col("_session").cast("string")).alias("session_id"),
        F.col("_visitor").alias(visitor), "*").drop("_visitor", "_session")
    return out


def sessionize(events: DataFrame, visitor: str = "anonymous_id", ts: str = "event_time",
               tiebreak: str = "touch_id", gap_seconds: int = 1800,
               customer: str | None = "customer_id", channel: str | None = "channel",
               flags: dict | None = None) -> DataFrame:
    """Sessions of ``events``: session_id (visitor#n, n from 1 in time order),
    visitor, session_start, session_end, events, smallest customer and the
    channel of the first event (by time, then ``tiebreak``), plus one boolean
    per entry of ``flags`` telling whether any event of the session met it.
    An event exactly ``gap`` after the previous one continues the session."""
    b = bucket_summaries(events, visitor, ts, tiebreak, gap_seconds, customer, channel, flags)
    return sessions_from_buckets(b, visitor, gap_seconds, customer, channel, list(flags or {}))
