"""Whole customer journeys: anonymous events of known devices, and revenue spread over all touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from tidepool.lake import Lake
from tidepool.operators.timelines import counts_until, with_neighbours
from tidepool.plans.campaigns import LOOKBACK_SECONDS
from tidepool.plans.purchases import CURRENT_PURCHASES_SQL, current_purchases
from tidepool.plans.touchpoints import FIRST_DELIVERIES_SQL, dedup_touchpoints
from tidepool.sources import given


def stitch_anonymous_events(events: DataFrame) -> DataFrame:
    """Events with the customer of the device: as delivered, else the next known one, else the last before."""
    near = with_neighbours(events.select("touch_id", "anonymous_id", "event_time", "customer_id"),
                           "anonymous_id", "event_time", "touch_id", "customer_id")
    by = (F.when(F.col("customer_id").isNotNull(), "given").when(F.col("later").isNotNull(), "later")
          .when(F.col("earlier").isNotNull(), "earlier").otherwise("none"))
    return near.select("touch_id", "anonymous_id", "event_time", "customer_id",
                       F.coalesce("customer_id", "later", "earlier").alias("resolved_customer_id"), by.alias("resolved_by"))


def linear_attribution(purchases: DataFrame, touches: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Each completed purchase's revenue spread evenly over the campaign touches in the time before it.

    A purchase meets only the days and campaigns of its customer, not the single touches.
    How many touches a campaign had in the range is the difference of two running counts."""
    lookback = lookback_seconds * MICROS_PER_SECOND
    bought = purchases.where((F.col("status") == "completed") & F.col("customer_id").isNotNull()).select(
        "purchase_id", "customer_id", "total_amount", epoch_micros("ordered_at").alias("until"))
    touched = touches.where(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull()).select(
        "customer_id", "campaign_id", epoch_micros("event_time").alias("time"))

    def day(time: F.Column) -> F.Column:
        return F.floor(time / F.lit(MICROS_PER_DAY))

    active = touched.select("customer_id", "campaign_id", day(F.col("time")).alias("day")).distinct()
    days = F.explode(F.sequence(day(F.col("until") - lookback), day(F.col("until")))).alias("day")
    near = bought.select("purchase_id", "customer_id", "until", days).join(active, ["customer_id", "day"]).select(
        "purchase_id", "customer_id", "campaign_id", "until").distinct()
    ends = F.explode(F.array(F.struct(F.col("until").alias("time"), F.lit(1).alias("sign")),
                             F.struct((F.col("until") - lookback - 1).alias("time"), F.lit(-1).alias("sign")))).alias("end")
    probes = near.select("purchase_id", "customer_id", "campaign_id", ends).select(
        "purchase_id", "customer_id", "campaign_id", "end.*")
    per = counts_until(touched, probes, ["customer_id", "campaign_id"]).groupBy("purchase_id", "campaign_id").agg(
        F.sum(F.col("sign") * F.col("n")).alias("touches")).where("touches > 0")
    per = per.withColumn("purchase_touches", F.sum("touches").over(Window.partitionBy("purchase_id")))
    share = F.coalesce(F.col("touches") / F.col("purchase_touches"), F.lit(1.0))
    return bought.join(per, "purchase_id", "left").select(
        "purchase_id", "campaign_id", "customer_id", F.coalesce("touches", F.lit(0)).alias("touches"),
        F.coalesce("purchase_touches", F.lit(0)).alias("purchase_touches"),
        (F.col("total_amount").cast("double") * share).alias("credit"))


# -- jobs --------------------------------------------------------------------
def stitch_anonymous_events_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write the events of known devices with their customers, replacing an earlier run's."""
    lake = lake or Lake.for_job(spark, "stitched-events")
    events = dedup_touchpoints(given.read(spark, tables_dir, "touchpoints"), with_deliveries=False)
    return spark.table(lake.replace_table(stitch_anonymous_events(events), "clean", "stitched_events", zone="clean"))


def linear_multi_touch_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    touches = dedup_touchpoints(given.read(spark, tables_dir, "touchpoints"), with_deliveries=False)
    return linear_attribution(current_purchases(given.read(spark, tables_dir, "purchases")), touches)


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
STITCHED_EVENTS_SQL = f"""
WITH e AS (SELECT touch_id, anonymous_id, event_time, customer_id FROM ({FIRST_DELIVERIES_SQL})),
n AS (SELECT *, first_value(customer_id IGNORE NULLS) OVER (PARTITION BY anonymous_id ORDER BY event_time, touch_id
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later,
             last_value(customer_id IGNORE NULLS) OVER (PARTITION BY anonymous_id ORDER BY event_time, touch_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM e)
SELECT touch_id, anonymous_id, event_time, customer_id, coalesce(customer_id, later, earlier) AS resolved_customer_id,
       CASE WHEN customer_id IS NOT NULL THEN 'given' WHEN later IS NOT NULL THEN 'later'
            WHEN earlier IS NOT NULL THEN 'earlier' ELSE 'none' END AS resolved_by
FROM n
"""

LINEAR_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT * FROM ({CURRENT_PURCHASES_SQL}) WHERE status = 'completed' AND customer_id IS NOT NULL),
e AS (SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE campaign_id IS NOT NULL),
t AS (SELECT p.purchase_id, e.campaign_id, count(*) AS touches FROM p JOIN e ON e.customer_id = p.customer_id
        AND e.event_time BETWEEN p.ordered_at - INTERVAL 7 DAY AND p.ordered_at GROUP BY 1, 2),
s AS (SELECT *, CAST(sum(touches) OVER (PARTITION BY purchase_id) AS BIGINT) AS purchase_touches FROM t)
SELECT p.purchase_id, s.campaign_id, p.customer_id, coalesce(s.touches, 0) AS touches,
       coalesce(s.purchase_touches, 0) AS purchase_touches,
       CAST(p.total_amount AS DOUBLE) * coalesce(s.touches / s.purchase_touches, 1) AS credit
FROM p LEFT JOIN s USING (purchase_id)
"""
