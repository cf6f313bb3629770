"""Churn features per labelled customer, from purchases and interactions
before the label date.

The cut-off is the label date at 00:00, so "before the cut-off" is the same
as "on an earlier day".  Orders, events and sessions are therefore first
pre-aggregated per (customer, day) with map-side combine -- a busy customer
costs one row per day -- and only those daily rows meet the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import day_of, floor_days_between, money
from tidepool.lake import Lake
from tidepool.plans.purchases import current_purchases
from tidepool.plans.touchpoints import dedup_touchpoints, sessionize_touchpoints
from tidepool.sources import given

FEATURE_COLUMNS = ["completed_orders", "revenue", "days_since_last_order", "touches", "sessions", "active_days"]


def churn_features(labels: DataFrame, current: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    done = current.where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
    orders_daily = done.groupBy("customer_id", day_of("ordered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amt"), F.max("ordered_at").alias("last"))
    events_daily = events.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", day_of("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    sessions_daily = sessions.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", day_of("session_start").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    lab = labels.select("customer_id", "label_date", "churned")

    def before(daily: DataFrame) -> DataFrame:
        return daily.join(lab.select("customer_id", "label_date"), "customer_id").where(
            F.col("day") < F.col("label_date"))

    o = before(orders_daily).groupBy("customer_id").agg(
        F.sum("n").alias("completed_orders"), F.sum("amt").alias("_rev"), F.max("last").alias("_last"))
    e = before(events_daily).groupBy("customer_id").agg(
        F.sum("n").alias("touches"), F.count(F.lit(1)).alias("active_days"))
    s = before(sessions_daily).groupBy("customer_id").agg(F.sum("n").alias("sessions"))
    out = lab.join(o, "customer_id", "left").join(e, "customer_id", "left").join(s, "customer_id", "left")
    cutoff = F.col("label_date").cast("timestamp_ntz")
    return out.withColumn("_cut", cutoff).select(
        "customer_id", F.coalesce("completed_orders", F.lit(0)).cast("long").alias("completed_orders"),
        money(F.coalesce("_rev", F.lit(0))).alias("revenue"),
        floor_days_between("_last", "_cut").alias("days_since_last_order"),
        F.coalesce("touches", F.lit(0)).cast("long").alias("touches"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"), "churned")


def features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = dedup_touchpoints(given.read(spark, tables_dir, "touchpoints"), with_deliveries=False)
    return churn_features(given.read(spark, tables_dir, "churn_labels"),
                          current_purchases(given.read(spark, tables_dir, "purchases")), events,
                          sessionize_touchpoints(events))


def churn_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "churn-features")
    name = lake.write_table(features_from_tables(spark, tables_dir), "ml", "churn_features",
                            mode="overwrite", zone="derived")
    return spark.table(name)


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
def _features_sql() -> str:
    from tidepool.plans.purchases import CURRENT_PURCHASES_SQL
    from tidepool.plans.touchpoints import DEDUPLICATED_TOUCHPOINTS_SQL, SESSIONS_SQL
    return f"""
WITH p AS (SELECT * FROM ({CURRENT_PURCHASES_SQL}) WHERE status = 'completed'),
e AS ({DEDUPLICATED_TOUCHPOINTS_SQL}),
s AS ({SESSIONS_SQL}),
po AS (SELECT l.customer_id, count(p.purchase_id) AS completed_orders, sum(p.total_amount) AS rev,
              max(p.ordered_at) AS last_at
       FROM churn_labels l JOIN p ON p.customer_id = l.customer_id AND p.ordered_at < CAST(l.label_date AS TIMESTAMP)
       GROUP BY 1),
eo AS (SELECT l.customer_id, count(*) AS touches, count(DISTINCT CAST(e.event_time AS DATE)) AS active_days
       FROM churn_labels l JOIN e ON e.customer_id = l.customer_id AND e.event_time < CAST(l.label_date AS TIMESTAMP)
       GROUP BY 1),
so AS (SELECT l.customer_id, count(*) AS sessions
       FROM churn_labels l JOIN s ON s.customer_id = l.customer_id AND s.session_start < CAST(l.label_date AS TIMESTAMP)
       GROUP BY 1)
SELECT l.customer_id, coalesce(po.completed_orders, 0) AS completed_orders,
       CAST(coalesce(po.rev, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(floor((epoch_us(CAST(l.label_date AS TIMESTAMP)) - epoch_us(po.last_at)) / 86400000000.0) AS INTEGER)
         AS days_since_last_order,
       coalesce(eo.touches, 0) AS touches, coalesce(so.sessions, 0) AS sessions,
       coalesce(eo.active_days, 0) AS active_days, l.churned
FROM churn_labels l LEFT JOIN po USING (customer_id) LEFT JOIN eo USING (customer_id) LEFT JOIN so USING (customer_id)
"""


CHURN_FEATURES_SQL = _features_sql()
