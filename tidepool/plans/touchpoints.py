"""Interaction events: deduplication, sessions and activity reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import MICROS_PER_SECOND, day_of, micros_between, norm_event_name
from tidepool.lake import Lake
from tidepool.operators.sessions import sessionize
from tidepool.sources import given

EVENT_COLUMNS = ["touch_id", "customer_id", "anonymous_id", "channel", "event_name", "event_time",
                 "received_at", "campaign_id", "page_url", "user_agent", "value", "properties"]
SESSION_GAP_SECONDS = 30 * 60
FUNNEL_STAGES = {"with_product_view": "product_view", "with_cart": "add_to_cart",
                 "with_checkout": "checkout", "with_purchase": "purchase"}


# -- transformations ---------------------------------------------------------
def dedup_touchpoints(touchpoints: DataFrame, with_deliveries: bool = True) -> DataFrame:
    """One row per touch_id: its first delivery (smallest received_at), with
    the event name trimmed and lower-cased, and the number of deliveries.

    Rows are dealt by touch_id first and sorted after that, so no task sorts all it
    has read, however many rows a compressed file holds.  Rows equal in touch_id and
    received_at are copies, so the choice is exact."""
    touchpoints = touchpoints.repartition("touch_id")
    if not with_deliveries:
        first = Window.partitionBy("touch_id").orderBy("received_at")
        df = touchpoints.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
        return df.withColumn("event_name", norm_event_name("event_name")).select(*EVENT_COLUMNS)
    rest = [c for c in EVENT_COLUMNS if c not in ("touch_id", "received_at")]
    agg = touchpoints.groupBy("touch_id").agg(F.min(F.struct("received_at", *rest)).alias("_first"),
                                              F.count(F.lit(1)).alias("deliveries"))
    df = agg.select("touch_id", "_first.*", "deliveries")
    return df.withColumn("event_name", norm_event_name("event_name")).select(*EVENT_COLUMNS, "deliveries")


def sessionize_touchpoints(events: DataFrame, flags: dict | None = None) -> DataFrame:
    """Sessions of deduplicated events per anonymous_id, 30 minutes apart."""
    s = sessionize(events, visitor="anonymous_id", ts="event_time", tiebreak="touch_id",
                   gap_seconds=SESSION_GAP_SECONDS, customer="customer_id", channel="channel",
                   flags=flags)
    return s.select("session_id", "anonymous_id", "session_start", "session_end",
                    F.col("events").cast("long").alias("events"), "customer_id", "first_channel",
                    *list(flags or {}))


def daily_channel_activity(events: DataFrame) -> DataFrame:
    return (events.groupBy(day_of("event_time").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("anonymous_id").alias("visitors"),
                 F.countDistinct("customer_id").alias("customers")))


def late_arrival_report(events: DataFrame) -> DataFrame:
    lag_us = micros_between("event_time", "received_at")
    return (events.withColumn("_lag", lag_us)
            .groupBy(day_of("event_time").alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("_lag") > 3600 * MICROS_PER_SECOND, 1)).alias("late_events"),
                 F.count(F.when(F.col("_lag") < 0, 1)).alias("skewed_events"),
                 F.max("_lag").alias("_max_lag"))
            .withColumn("max_lag_seconds", F.expr(f"_max_lag div {MICROS_PER_SECOND}"))
            .drop("_max_lag"))


def conversion_funnel(events: DataFrame) -> DataFrame:
    flags = {name: F.col("event_name") == stage for name, stage in FUNNEL_STAGES.items()}
    s = sessionize_touchpoints(events, flags=flags)
    return (s.groupBy(day_of("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *[F.count(F.when(F.col(n), 1)).alias(n) for n in FUNNEL_STAGES]))




def parse_touch_properties(events: DataFrame) -> DataFrame:
    """Product, quantity and search text from the JSON properties.  A value is
    valid when all of it is one JSON object; a member of another type than
    expected counts as absent."""
    # the parser takes text after a value; inside an array and inside an object such text breaks the JSON
    inside = [F.try_parse_json(F.concat(F.lit(a), "properties", F.lit(b))) for a, b in (('{"p":', "}"), ("[", "]"))]
    whole = F.when(inside[1].isNotNull(), F.try_variant_get(inside[0], "$.p", "variant"))
    parsed = events.select("touch_id", "properties", whole.alias("p"))

    def member(name: str, kind: str, json_kind: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get("p", f"$.{name}", "variant")) == json_kind
        return F.when(found, F.try_variant_get("p", f"$.{name}", kind))

    is_object = F.coalesce(F.schema_of_variant("p").startswith("OBJECT"), F.lit(False))
    return parsed.select(
        "touch_id", F.when(F.col("properties").isNotNull(), is_object).alias("props_valid"),
        member("sku", "string", "STRING").alias("sku"), member("qty", "int", "BIGINT").alias("qty"),
        member("q", "string", "STRING").alias("search_query"))


def customer_engagement_daily(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per known customer and day: events, sessions started, channels, cart value.

    The grouping uses hash aggregation with partial aggregation, so a customer
    with a large share of all events is pre-aggregated in every task before
    the shuffle."""
    known = events.where(F.col("customer_id").isNotNull())
    daily = (known.groupBy("customer_id", day_of("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("events"),
                  F.array_sort(F.collect_set("channel")).alias("channels"),
                  F.sum(F.when(F.col("event_name") == "add_to_cart", F.col("value"))).alias("cart_value"),
                  F.max((F.col("event_name") == "add_to_cart").cast("int")).alias("_has_cart")))
    started = (sessions.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", day_of("session_start").alias("day"))
               .agg(F.count(F.lit(1)).alias("sessions")))
    out = daily.join(started, ["customer_id", "day"], "left")
    return out.select("customer_id", "day", "events",
                      F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "channels",
                      F.when(F.col("_has_cart") == 1, F.col("cart_value")).alias("cart_value"))


def approx_daily_distinct_visitors(touchpoints: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Theta sketches per day: exact below 2^lg_nom_entries distinct values,
    about 1/sqrt(2^lg) relative error above."""
    return (touchpoints.groupBy(day_of("event_time").alias("day"))
            .agg(F.theta_sketch_agg("anonymous_id", lg_nom_entries).alias("_v"),
                 F.theta_sketch_agg("customer_id", lg_nom_entries).alias("_c"))
            .select("day", F.theta_sketch_estimate("_v").cast("double").alias("visitors_est"),
                    F.theta_sketch_estimate("_c").cast("double").alias("customers_est")))


def approx_top_pages(events: DataFrame, k: int = 20) -> DataFrame:
    """Most viewed page paths.  Counts are aggregated per path with map-side
    combine, so only (path, partial count) pairs are shuffled, and the top k
    is taken per task before the final merge; the counts are exact, well
    inside the allowed error."""
    views = events.where(F.col("event_name").isin("page_view", "product_view")
                         & F.col("page_url").isNotNull())
    paths = views.select(F.substring_index("page_url", "?", 1).alias("path"))
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).cast("double").alias("views_est"))
    return counts.orderBy(F.col("views_est").desc(), F.col("path")).limit(k)


# -- jobs --------------------------------------------------------------------
def _events(spark: SparkSession, tables_dir: str, with_deliveries: bool = False) -> DataFrame:
    return dedup_touchpoints(given.read(spark, tables_dir, "touchpoints"), with_deliveries)


def dedup_touchpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "dedup-touchpoints")
    name = lake.write_table(_events(spark, tables_dir, True), "clean", "touchpoints_dedup",
                            mode="overwrite", zone="clean")
    return spark.table(name)


def sessionize_touchpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "sessions")
    sessions = sessionize_touchpoints(_events(spark, tables_dir))
    name = lake.write_table(sessions, "clean", "sessions", mode="overwrite", zone="derived")
    return spark.table(name)


def daily_channel_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_channel_activity(_events(spark, tables_dir))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(_events(spark, tables_dir))


def conversion_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_funnel(_events(spark, tables_dir))


def parse_touch_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_touch_properties(_events(spark, tables_dir))


def customer_engagement_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return customer_engagement_daily(events, sessionize_touchpoints(events))


def approx_daily_distinct_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_visitors(given.read(spark, tables_dir, "touchpoints"))


def approx_top_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_pages(_events(spark, tables_dir))


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
DEDUPLICATED_TOUCHPOINTS_SQL = """
SELECT touch_id, customer_id, anonymous_id, channel,
       lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')) AS event_name,
       event_time, received_at, campaign_id, page_url, user_agent, value, properties, deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY touch_id ORDER BY received_at) AS rn,
             count(*) OVER (PARTITION BY touch_id) AS deliveries
      FROM touchpoints)
WHERE rn = 1
"""

FIRST_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (deliveries) FROM ({DEDUPLICATED_TOUCHPOINTS_SQL})
"""

_SESSION_EVENTS_SQL = f"""
WITH e AS ({DEDUPLICATED_TOUCHPOINTS_SQL}),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS st
  FROM e WINDOW w AS (PARTITION BY anonymous_id ORDER BY event_time, touch_id)),
n AS (
  SELECT *, sum(st) OVER (PARTITION BY anonymous_id ORDER BY event_time, touch_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM g)
"""

SESSIONS_SQL = _SESSION_EVENTS_SQL + """
SELECT anonymous_id || '#' || CAST(sn AS VARCHAR) AS session_id, anonymous_id,
       min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       min(customer_id) AS customer_id, arg_min(channel, (epoch_us(event_time), touch_id)) AS first_channel
FROM n GROUP BY anonymous_id, sn
"""

DAILY_CHANNEL_ACTIVITY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, channel, count(*) AS events,
       count(DISTINCT anonymous_id) AS visitors, count(DISTINCT customer_id) AS customers
FROM ({DEDUPLICATED_TOUCHPOINTS_SQL}) GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, channel, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) < 0) AS skewed_events,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM ({DEDUPLICATED_TOUCHPOINTS_SQL}) GROUP BY 1, 2
"""

CONVERSION_FUNNEL_SQL = _SESSION_EVENTS_SQL + """
, s AS (
  SELECT anonymous_id, sn, min(event_time) AS session_start,
         max(CASE WHEN event_name = 'product_view' THEN 1 ELSE 0 END) AS pv,
         max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS ac,
         max(CASE WHEN event_name = 'checkout' THEN 1 ELSE 0 END) AS co,
         max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS pu
  FROM n GROUP BY anonymous_id, sn)
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, sum(pv) AS with_product_view,
       sum(ac) AS with_cart, sum(co) AS with_checkout, sum(pu) AS with_purchase
FROM s GROUP BY 1
"""

CUSTOMER_ENGAGEMENT_DAILY_SQL = f"""
WITH e AS ({DEDUPLICATED_TOUCHPOINTS_SQL}),
s AS ({SESSIONS_SQL}),
d AS (
  SELECT customer_id, CAST(event_time AS DATE) AS day, count(*) AS events,
         list_sort(list_distinct(list(channel))) AS channels,
         sum(CASE WHEN event_name = 'add_to_cart' THEN value END) AS cart_value
  FROM e WHERE customer_id IS NOT NULL GROUP BY 1, 2),
ss AS (SELECT customer_id, CAST(session_start AS DATE) AS day, count(*) AS sessions
       FROM s WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT d.customer_id, d.day, d.events, coalesce(ss.sessions, 0) AS sessions, d.channels, d.cart_value
FROM d LEFT JOIN ss ON d.customer_id = ss.customer_id AND d.day = ss.day
"""

PARSED_PROPERTIES_SQL = f"""
WITH e AS ({DEDUPLICATED_TOUCHPOINTS_SQL}),
v AS (SELECT touch_id, CASE WHEN json_valid(properties) THEN properties END AS j,
             CASE WHEN properties IS NULL THEN NULL
                  WHEN NOT json_valid(properties) THEN false
                  ELSE json_type(CASE WHEN json_valid(properties) THEN properties END) = 'OBJECT' END AS props_valid
      FROM e),
w AS (SELECT touch_id, props_valid, CASE WHEN props_valid THEN j END AS o FROM v)
SELECT touch_id, props_valid,
       CASE WHEN json_type(o, '$.sku') = 'VARCHAR' THEN o->>'$.sku' END AS sku,
       CASE WHEN json_type(o, '$.qty') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.qty' AS INTEGER) END AS qty,
       CASE WHEN json_type(o, '$.q') = 'VARCHAR' THEN o->>'$.q' END AS search_query
FROM w
"""

HOURLY_WINDOW_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, channel, count(DISTINCT touch_id) AS events
FROM touchpoints GROUP BY 1, 2
"""
