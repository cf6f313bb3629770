"""Customer 360 as a sequence of SQL steps run by the pipeline runner."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tidepool.lake import Lake
from tidepool.plans import pipeline
from tidepool.sources import given


def _sql_file(rel: str) -> str:
    return resources.files("tidepool.plans").joinpath("sql", rel).read_text(encoding="utf-8")


def customer_360_pipeline() -> pipeline.Pipeline:
    spec = pipeline.parse_text(_sql_file("customer_360.yml"))
    return pipeline.load(spec, "customer_360", _sql_file)


def build_customer_360(lake: Lake, profiles: DataFrame, purchases: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Register the sources as views, run the steps, return the written table."""
    profiles.createOrReplaceTempView("profiles")
    purchases.createOrReplaceTempView("purchases")
    touchpoints.createOrReplaceTempView("touchpoints")
    report = pipeline.run(lake, customer_360_pipeline(), raise_on_error=True)
    return lake.spark.table(report[-1][4])


def customer_360_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "customer-360")
    return build_customer_360(lake, given.read(spark, tables_dir, "profiles"),
                              given.read(spark, tables_dir, "purchases"),
                              given.read(spark, tables_dir, "touchpoints"))


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
def _customer_360_sql() -> str:
    from tidepool.plans.purchases import CUSTOMER_PURCHASE_SUMMARY_SQL
    from tidepool.plans.touchpoints import DEDUPLICATED_TOUCHPOINTS_SQL, SESSIONS_SQL
    return f"""
WITH latest AS (SELECT * FROM profiles WHERE snapshot = (SELECT max(snapshot) FROM profiles)),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY record_id DESC) AS rn
                     FROM latest WHERE source = 'shop' AND customer_id IS NOT NULL) WHERE rn = 1),
ps AS ({CUSTOMER_PURCHASE_SUMMARY_SQL}),
e AS (SELECT customer_id, count(*) AS touches, max(event_time) AS last_touch_at
      FROM ({DEDUPLICATED_TOUCHPOINTS_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT customer_id, count(*) AS sessions FROM ({SESSIONS_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT customer_id FROM latest WHERE source = 'crm' AND customer_id IS NOT NULL)
SELECT c.customer_id, lower(regexp_replace(c.email, '^\\s+|\\s+$', '', 'g')) AS email,
       upper(regexp_replace(c.country, '^\\s+|\\s+$', '', 'g')) AS country, c.city, c.first_name, c.last_name,
       coalesce(ps.completed_orders, 0) AS completed_orders,
       coalesce(ps.revenue, CAST(0 AS DECIMAL(18,2))) AS revenue, ps.last_order_at,
       coalesce(e.touches, 0) AS touches, coalesce(s.sessions, 0) AS sessions, e.last_touch_at,
       k.customer_id IS NOT NULL AS crm_linked
FROM c LEFT JOIN ps USING (customer_id) LEFT JOIN e USING (customer_id) LEFT JOIN s USING (customer_id)
       LEFT JOIN k USING (customer_id)
"""


CUSTOMER_360_SQL = _customer_360_sql()
