"""Campaign attribution: last campaign touch before each purchase, and
campaign performance.

The attribution is an as-of join (the latest touch at or before the order,
within seven days) per customer.  Joining all of a customer's touches to all
of their purchases would emit every pair for a busy customer, so instead the
purchases and touches are merged into one time line, cut into hourly
buckets per customer: a running maximum inside each (customer, bucket) finds
the latest earlier touch in the bucket, and a running maximum over the
per-bucket best touches (one row per customer and bucket, bounded by time
span) carries it across buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import MICROS_PER_SECOND, epoch_micros, money
from tidepool.plans.purchases import current_purchases
from tidepool.plans.touchpoints import dedup_touchpoints
from tidepool.session import written
from tidepool.sources import given

LOOKBACK_SECONDS = 7 * 86_400
BUCKET_SECONDS = 3_600


def last_touch_attribution(purchases: DataFrame, touches: DataFrame, campaigns: DataFrame,
                           lookback_seconds: int = LOOKBACK_SECONDS,
                           bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    buy = purchases.where((F.col("status") == "completed") & F.col("customer_id").isNotNull()).select(
        "purchase_id", "customer_id", "ordered_at", "total_amount")
    cand = touches.where(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
    touch_rows = cand.select(
        "customer_id", epoch_micros("event_time").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(epoch_micros("event_time").alias("t"), F.col("touch_id").alias("id"),
                 F.col("campaign_id").alias("campaign")).alias("_touch"),
        F.lit(None).cast("long").alias("purchase_id"))
    buy_rows = buy.select(
        "customer_id", epoch_micros("ordered_at").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(touch_rows.schema["_touch"].dataType).alias("_touch"), "purchase_id")
    line = touch_rows.unionByName(buy_rows).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))
    local = Window.partitionBy("customer_id", "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, 0)
    line = line.withColumn("_best_here", F.max("_touch").over(local))
    per_bucket = line.groupBy("customer_id", "_b").agg(F.max("_touch").alias("_bucket_best"))
    carry = per_bucket.withColumn("_best_before", F.max("_bucket_best").over(
        Window.partitionBy("customer_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    at_buy = line.where(F.col("_kind") == 1).join(carry.select("customer_id", "_b", "_best_before"),
                                                  ["customer_id", "_b"])
    best = F.greatest(F.col("_best_here"), F.col("_best_before"))
    in_range = best["t"] >= F.col("_t") - F.lit(lookback_seconds * MICROS_PER_SECOND)
    winners = at_buy.select("purchase_id", F.when(in_range, best).alias("_w"))
    known = campaigns.select(F.col("campaign_id").alias("_known_id")).distinct()
    out = buy.join(winners, "purchase_id").select(
        "purchase_id", "customer_id", "ordered_at", "total_amount",
        F.col("_w.campaign").alias("campaign_id"), F.col("_w.id").alias("touch_id"))
    out = out.join(known, out["campaign_id"] == known["_known_id"], "left")
    return out.select("purchase_id", "customer_id", "ordered_at", "total_amount", "campaign_id", "touch_id",
                      F.when(F.col("campaign_id").isNotNull(), F.col("_known_id").isNotNull()).alias("campaign_known"))


def campaign_performance(attribution: DataFrame, touches: DataFrame, campaigns: DataFrame) -> DataFrame:
    reach = (touches.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
             .agg(F.count(F.lit(1)).alias("touches"), F.countDistinct("customer_id").alias("customers")))
    credited = (attribution.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_rev")))
    ids = (campaigns.select("campaign_id").unionByName(reach.select("campaign_id"))
           .unionByName(credited.select("campaign_id")).distinct())
    out = (ids.join(reach, "campaign_id", "left").join(credited, "campaign_id", "left")
           .join(campaigns.select("campaign_id", "budget"), "campaign_id", "left"))
    revenue = money(F.coalesce(F.col("_rev"), F.lit(0)))
    return out.select(
        "campaign_id", F.coalesce("touches", F.lit(0)).cast("long").alias("touches"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), revenue.alias("revenue"), "budget",
        F.when(F.col("budget").isNotNull() & (F.col("budget") != 0),
               (revenue / F.col("budget")).cast("double")).alias("return_on_budget"))


def _inputs(spark: SparkSession, tables_dir: str):
    purchases = current_purchases(given.read(spark, tables_dir, "purchases"))
    touches = dedup_touchpoints(given.read(spark, tables_dir, "touchpoints"), with_deliveries=False)
    return purchases, touches, given.read(spark, tables_dir, "campaigns")


def campaign_last_touch_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_touch_attribution(*_inputs(spark, tables_dir))


def campaign_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases, touches, campaigns = _inputs(spark, tables_dir)
    touches = written(touches.where(F.col("campaign_id").isNotNull())
                      .select("touch_id", "customer_id", "campaign_id", "event_time"), "campaign-touches")
    attribution = last_touch_attribution(purchases, touches, campaigns)
    return campaign_performance(attribution, touches, campaigns)


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
def _attribution_sql() -> str:
    from tidepool.plans.purchases import CURRENT_PURCHASES_SQL
    from tidepool.plans.touchpoints import DEDUPLICATED_TOUCHPOINTS_SQL
    return f"""
WITH p AS (SELECT * FROM ({CURRENT_PURCHASES_SQL}) WHERE status = 'completed' AND customer_id IS NOT NULL),
t AS (SELECT * FROM ({DEDUPLICATED_TOUCHPOINTS_SQL}) WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL),
c AS (SELECT p.purchase_id, t.campaign_id, t.touch_id,
             row_number() OVER (PARTITION BY p.purchase_id ORDER BY t.event_time DESC, t.touch_id DESC) AS rn
      FROM p JOIN t ON t.customer_id = p.customer_id
       AND t.event_time <= p.ordered_at AND t.event_time >= p.ordered_at - INTERVAL 7 DAY),
w AS (SELECT * FROM c WHERE rn = 1)
SELECT p.purchase_id, p.customer_id, p.ordered_at, p.total_amount, w.campaign_id, w.touch_id,
       CASE WHEN w.campaign_id IS NULL THEN NULL
            ELSE w.campaign_id IN (SELECT campaign_id FROM campaigns) END AS campaign_known
FROM p LEFT JOIN w USING (purchase_id)
"""


def _performance_sql() -> str:
    from tidepool.plans.touchpoints import DEDUPLICATED_TOUCHPOINTS_SQL
    return f"""
WITH a AS ({_attribution_sql()}),
t AS (SELECT campaign_id, count(*) AS touches, count(DISTINCT customer_id) AS customers
      FROM ({DEDUPLICATED_TOUCHPOINTS_SQL}) WHERE campaign_id IS NOT NULL GROUP BY 1),
o AS (SELECT campaign_id, count(*) AS orders, sum(total_amount) AS rev FROM a WHERE campaign_id IS NOT NULL GROUP BY 1),
ids AS (SELECT campaign_id FROM campaigns UNION SELECT campaign_id FROM t UNION SELECT campaign_id FROM o)
SELECT ids.campaign_id, coalesce(t.touches, 0) AS touches, coalesce(t.customers, 0) AS customers,
       coalesce(o.orders, 0) AS orders, CAST(coalesce(o.rev, 0) AS DECIMAL(18,2)) AS revenue, c.budget,
       CASE WHEN c.budget IS NULL OR c.budget = 0 THEN NULL
            ELSE CAST(CAST(coalesce(o.rev, 0) AS DECIMAL(18,2)) / c.budget AS DOUBLE) END AS return_on_budget
FROM ids LEFT JOIN t USING (campaign_id) LEFT JOIN o USING (campaign_id) LEFT JOIN campaigns c USING (campaign_id)
"""


LAST_TOUCH_ATTRIBUTION_SQL = _attribution_sql()
CAMPAIGN_PERFORMANCE_SQL = _performance_sql()
