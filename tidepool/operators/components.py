"""Connected components of records linked through shared keys.

Every key links its records to the smallest of them, so a key shared by many
records costs one link per record and never all pairs.  The links are then
rewired in rounds of two steps (the published large-star / small-star method):
each node points its larger neighbours, and then its smaller ones, to the
smallest neighbour it knows.  Chains shrink by a constant factor each round,
so the number of rounds grows with the logarithm of the longest chain; when
nothing changes any more, every node points to the smallest node of its
component.  Links are checkpointed each round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.join(least, "node").where("other > node").select(
        F.col("other").alias("high"), F.least("node", "least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    rewired = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rewired.union(least.select("high", F.col("least").alias("low")))


def star_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Rewire ``links`` (high, low), high > low, until every node that is not
    the smallest of its component has one link, to that smallest node.
    Returns the links and the number of rounds taken."""
    checkpoint_dir(links.sparkSession)
    links, before, rounds = links.distinct().checkpoint(), None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before or not state[0]:
            return links, rounds
        before, rounds = state, rounds + 1
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()


def connected_components(links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``links`` holds (node, key) pairs; returns (node, component) for
    every node that has at least one key.  ``component`` is the smallest node
    id of its component (binary string order for strings)."""
    pairs = links.select(F.col(node).alias("node"), F.col(key).alias("key")).where("key IS NOT NULL")
    hubs = pairs.groupBy("key").agg(F.min("node").alias("low"))
    stars, _ = star_links(pairs.join(hubs, "key").where("node > low").select(F.col("node").alias("high"), "low"))
    return pairs.select("node").distinct().join(stars, F.col("node") == F.col("high"), "left").select(
        F.col("node").alias(node), F.coalesce("low", "node").alias("component"))
