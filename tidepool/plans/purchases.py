"""Shop purchases: current state, order lines and customer summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import (day_of, floor_days_between, monday_of, money, norm_code,
                                        norm_country)
from tidepool.lake import Lake
from tidepool.operators.keyed import KeyedTable, first_per_key
from tidepool.operators.ranking import rank_by
from tidepool.sources import given

PURCHASE_COLUMNS = ["purchase_id", "customer_id", "channel", "store_id", "ordered_at", "updated_at",
                    "status", "total_amount", "discount_amount", "coupon_code", "payment_method", "lines"]
RFM_AS_OF = "2024-03-01 00:00:00"


# -- transformations ---------------------------------------------------------
def current_purchases(purchases: DataFrame) -> DataFrame:
    """The row with the latest update of each purchase (equal rows collapse)."""
    return first_per_key(purchases, ["purchase_id"], [F.col("updated_at").desc()]).select(*PURCHASE_COLUMNS)


def purchase_lines_flat(current: DataFrame) -> DataFrame:
    lines = current.select("purchase_id", "customer_id", "status", "ordered_at",
                           F.posexplode("lines").alias("_pos", "_line"))
    return lines.select(
        "purchase_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "customer_id", "status",
        "ordered_at", F.col("_line.sku").alias("sku"), F.col("_line.qty").alias("qty"),
        F.col("_line.unit_price").alias("unit_price"),
        money(F.col("_line.qty").cast("decimal(10,0)") * F.col("_line.unit_price")).alias("line_amount"))


def customer_purchase_summary(current: DataFrame) -> DataFrame:
    done = F.col("status") == "completed"
    return (current.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(done, 1)).alias("completed_orders"),
        money(F.coalesce(F.sum(F.when(done, F.col("total_amount"))), F.lit(0))).alias("revenue"),
        F.count(F.when(F.col("status") == "refunded", 1)).alias("refunded_orders"),
        F.min(F.when(done, F.col("ordered_at"))).alias("first_order_at"),
        F.max(F.when(done, F.col("ordered_at"))).alias("last_order_at")))


def rfm_scores(summary: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary bands 1..5 from global ranks (rank 1 =
    worst), computed with a distributed rank rather than a one-task window."""
    base = (summary.where(F.col("completed_orders") >= 1)
            .withColumn("_as_of", F.lit(as_of).cast("timestamp_ntz"))
            .select("customer_id", floor_days_between("last_order_at", "_as_of").alias("recency_days"),
                    F.col("completed_orders").alias("frequency"), F.col("revenue").alias("monetary"))
            .checkpoint())  # three ranks and a count reuse it
    ranked = rank_by(base, "recency_days", "_r", ascending=False)
    ranked = rank_by(ranked, "frequency", "_f", ascending=True)
    ranked = rank_by(ranked, "monetary", "_m", ascending=True)
    ranked = ranked.withColumn("_total", base.select(F.count(F.lit(1))).scalar())

    def score(r):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(r) - 1) / F.col("_total"))).cast("int")

    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score")
    ).withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def top_skus_by_country(lines: DataFrame, latest_profiles: DataFrame, k: int = 10) -> DataFrame:
    shop = first_per_key(latest_profiles.where(F.col("source") == "shop"), ["customer_id"],
                         [F.col("record_id").desc()])
    country = shop.select("customer_id", norm_country("country").alias("country"))
    sold = lines.where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
    per = (sold.join(country, "customer_id").groupBy("country", "sku")
           .agg(F.sum("qty").cast("long").alias("units"), money(F.sum("line_amount")).alias("revenue")))
    # one window partition per country over its distinct skus: bounded by the catalogue
    w = Window.partitionBy("country").orderBy(F.col("units").desc(), F.col("sku"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("country", "rank", "sku", "units", "revenue"))


def coupon_usage(current: DataFrame) -> DataFrame:
    used = current.where((F.col("status") == "completed") & F.col("coupon_code").isNotNull())
    return (used.groupBy(norm_code("coupon_code").alias("code")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"),
        money(F.sum("discount_amount")).alias("discount_total"), money(F.sum("total_amount")).alias("revenue")))


def store_daily_sales(current: DataFrame) -> DataFrame:
    sold = current.where((F.col("channel") == "store") & (F.col("status") == "completed"))
    units = F.aggregate("lines", F.lit(0).cast("long"),
                        lambda acc, x: acc + F.coalesce(x["qty"].cast("long"), F.lit(0)))
    return (sold.groupBy("store_id", day_of("ordered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("revenue"),
        F.sum(units).cast("long").alias("units")))


def retention_cohorts(current: DataFrame) -> DataFrame:
    done = current.where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
    weeks = done.select("customer_id", monday_of("ordered_at").alias("week"))
    cohort = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohort, "customer_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.countDistinct("customer_id").alias("active_customers")))
    return (active.join(sizes, "cohort_week")
            .withColumn("retention", (F.col("active_customers") / F.col("cohort_size")).cast("double"))
            .select("cohort_week", "week_offset", "active_customers", "cohort_size", "retention"))


def approx_purchase_amount_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles per channel from Greenwald-Khanna summaries (rank error at
    most n/accuracy), merged across tasks."""
    done = current.where((F.col("status") == "completed") & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (done.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("channel", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# -- jobs --------------------------------------------------------------------
def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_purchases(given.read(spark, tables_dir, "purchases"))


def current_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the purchase export into a current-state table keyed by
    purchase_id; replaying the export leaves the table unchanged."""
    lake = Lake.for_job(spark, "current-purchases")
    table = KeyedTable(spark, lake.path("state", "current_purchases"), ["purchase_id"],
                       [F.col("updated_at").desc()])
    table.merge(given.read(spark, tables_dir, "purchases"))
    return table.read().select(*PURCHASE_COLUMNS)


def purchase_lines_flat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_lines_flat(_current(spark, tables_dir))


def customer_purchase_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_purchase_summary(_current(spark, tables_dir))


def rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_scores(customer_purchase_summary(_current(spark, tables_dir)))


def top_skus_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.plans.profiles import latest_rows
    lines = purchase_lines_flat(_current(spark, tables_dir))
    return top_skus_by_country(lines, latest_rows(given.read(spark, tables_dir, "profiles")))


def coupon_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coupon_usage(_current(spark, tables_dir))


def store_daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_daily_sales(_current(spark, tables_dir))


def retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_cohorts(_current(spark, tables_dir))


def approx_purchase_amount_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_purchase_amount_percentiles(_current(spark, tables_dir))


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
CURRENT_PURCHASES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY updated_at DESC) AS rn FROM purchases)
WHERE rn = 1
"""

PURCHASE_LINES_SQL = f"""
SELECT purchase_id, CAST(i AS INTEGER) AS line_no, customer_id, status, ordered_at,
       lines[i].sku AS sku, lines[i].qty AS qty, lines[i].unit_price AS unit_price,
       CAST(lines[i].qty * lines[i].unit_price AS DECIMAL(18,2)) AS line_amount
FROM (SELECT *, generate_subscripts(lines, 1) AS i FROM ({CURRENT_PURCHASES_SQL}))
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_orders,
       min(ordered_at) FILTER (WHERE status = 'completed') AS first_order_at,
       max(ordered_at) FILTER (WHERE status = 'completed') AS last_order_at
FROM ({CURRENT_PURCHASES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH b AS (
  SELECT customer_id,
         CAST(floor((epoch_us(TIMESTAMP '2024-03-01 00:00:00') - epoch_us(last_order_at)) / 86400000000.0) AS INTEGER)
           AS recency_days,
         completed_orders AS frequency, revenue AS monetary
  FROM ({CUSTOMER_PURCHASE_SUMMARY_SQL}) WHERE completed_orders >= 1),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS VARCHAR) ||
       CAST(CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS VARCHAR) ||
       CAST(CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS VARCHAR) AS rfm
FROM r
"""

TOP_SKUS_BY_COUNTRY_SQL = f"""
WITH latest AS (SELECT * FROM profiles WHERE snapshot = (SELECT max(snapshot) FROM profiles)),
shop AS (SELECT customer_id, upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country FROM (
           SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY record_id DESC) AS rn
           FROM latest WHERE source = 'shop') WHERE rn = 1),
l AS ({PURCHASE_LINES_SQL}),
agg AS (SELECT s.country, l.sku, CAST(sum(l.qty) AS BIGINT) AS units,
               CAST(sum(l.line_amount) AS DECIMAL(18,2)) AS revenue
        FROM l JOIN shop s ON s.customer_id = l.customer_id
        WHERE l.status = 'completed' AND l.customer_id IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY units DESC, sku) AS rank FROM agg)
SELECT country, CAST(rank AS INTEGER) AS rank, sku, units, revenue FROM rk WHERE rank <= 10
"""

COUPON_USAGE_SQL = f"""
SELECT upper(regexp_replace(coupon_code, '^\\s+|\\s+$', '', 'g')) AS code, count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discount_total,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM ({CURRENT_PURCHASES_SQL}) WHERE status = 'completed' AND coupon_code IS NOT NULL GROUP BY 1
"""

STORE_DAILY_SALES_SQL = f"""
SELECT store_id, CAST(ordered_at AS DATE) AS day, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(sum((SELECT coalesce(sum(x.qty), 0) FROM unnest(lines) AS t(x))) AS BIGINT) AS units
FROM ({CURRENT_PURCHASES_SQL}) WHERE channel = 'store' AND status = 'completed' GROUP BY 1, 2
"""

RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT customer_id, CAST(date_trunc('week', ordered_at) AS DATE) AS week
           FROM ({CURRENT_PURCHASES_SQL}) WHERE status = 'completed' AND customer_id IS NOT NULL),
c AS (SELECT customer_id, min(week) AS cohort_week FROM p GROUP BY 1),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_week, CAST((p.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
             count(DISTINCT p.customer_id) AS active_customers
      FROM p JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, a.active_customers, z.cohort_size,
       CAST(a.active_customers AS DOUBLE) / z.cohort_size AS retention
FROM a JOIN z USING (cohort_week)
"""
