"""What is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.purchases import CURRENT_PURCHASES_SQL, current_purchases
from tidepool.sources import given

PIECE = 128  # products of a basket that meet in one row


def bought_products(current: DataFrame) -> DataFrame:
    """(purchase_id, skus) of completed purchases: their products of at least one piece, each once."""
    bought = F.filter("lines", lambda line: line["sku"].isNotNull() & (line["qty"] > 0))
    return current.where(F.col("status") == "completed").select("purchase_id", F.array_distinct(bought["sku"]).alias("skus"))


def product_pairs(baskets: DataFrame, piece: int = PIECE) -> DataFrame:
    """(sku, companion_sku, together): in how many baskets two products are found, in both orders.

    A basket is cut into pieces, and each two pieces are a row of their own that any task may
    take, so a very large basket is spread over many tasks.  Counts are summed up in the task
    first, so a very common pair costs one row per task."""
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size("skus") - 1) / piece).cast("int")),
                      lambda i: F.slice("skus", i * piece + 1, piece))
    pieces = baskets.where(F.size("skus") > 1).select("purchase_id", cut.alias("pieces"))
    left = pieces.select("purchase_id", "pieces", F.posexplode("pieces").alias("i", "left"))
    both = left.select("purchase_id", "i", "left", F.posexplode("pieces").alias("j", "right"))
    return (both.repartition("purchase_id", "i", "j").select(F.explode("left").alias("sku"), "right")
            .select("sku", F.explode("right").alias("companion_sku")).where("sku <> companion_sku")
            .groupBy("sku", "companion_sku").agg(F.count("*").alias("together")))


def frequently_bought_together(baskets: DataFrame, most: int = 5) -> DataFrame:
    """For each product the ``most`` products found most often in the same baskets."""
    best = Window.partitionBy("sku").orderBy(F.desc("together"), "companion_sku")
    top = product_pairs(baskets).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    sold = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("sku_baskets"))
    return top.join(sold, "sku").select("sku", "rank", "companion_sku", "together", "sku_baskets",
                                        (F.col("together") / F.col("sku_baskets")).alias("confidence"))


def frequently_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequently_bought_together(bought_products(current_purchases(given.read(spark, tables_dir, "purchases"))))


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT purchase_id, line.sku AS sku FROM (
               SELECT purchase_id, unnest(lines) AS line FROM ({CURRENT_PURCHASES_SQL}) WHERE status = 'completed')
           WHERE line.sku IS NOT NULL AND line.qty > 0),
n AS (SELECT sku, count(*) AS sku_baskets FROM i GROUP BY 1),
t AS (SELECT a.sku, b.sku AS companion_sku, count(*) AS together
      FROM i a JOIN i b ON a.purchase_id = b.purchase_id AND a.sku <> b.sku GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY together DESC, companion_sku) AS rank FROM t)
SELECT sku, CAST(rank AS INTEGER) AS rank, companion_sku, together, sku_baskets,
       CAST(together AS DOUBLE) / sku_baskets AS confidence
FROM r JOIN n USING (sku) WHERE rank <= 5
"""
