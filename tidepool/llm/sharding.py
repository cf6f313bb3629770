"""Sharding records over fixed virtual slots.

A record's key is hashed into one of some thousands of slots, for good.  Which shard
holds a slot is written in a small map, built from the bytes per slot so that shards
are near equal, and kept in versions.  When data or the number of shards changes, the
map is edited: slots move from full to empty shards, as few as balance needs, and all
records of other slots stay where they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.session import work_root, written

SLOTS = 4096
PARTS = 64


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; null is a key like any other."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def assign(slot_bytes: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None) -> dict[int, int]:
    """A shard per slot.  Slots new to ``current`` go, largest first, to the emptiest shard;
    then slots move from the fullest to the emptiest shard while that evens them out."""
    placed = {s: shard for s, shard in (current or {}).items() if shard < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += slot_bytes.get(slot, 0)
    heap = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(slot_bytes.keys() - placed.keys(), key=lambda s: (-slot_bytes[s], s)):
        n, shard = heap[0]
        placed[slot] = shard
        heapq.heapreplace(heap, (n + slot_bytes[slot], shard))
        load[shard] += slot_bytes[slot]
    held = {shard: {s for s, at in placed.items() if at == shard} for shard in range(shards)}
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [s for s in held[full] if 0 < slot_bytes.get(s, 0) < gap]
        if not movable or gap * shards * 1000 < sum(load):  # within a thousandth of a shard
            return placed
        slot = min(movable, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
        held[full].remove(slot)
        held[empty].add(slot)
        placed[slot] = empty
        load[full] -= slot_bytes[slot]
        load[empty] += slot_bytes[slot]


def save_map(spark: SparkSession, folder: str, shard_of: Mapping[int, int]) -> int:
    """Store a slot-to-shard map as the next version below ``folder``; returns the version."""
    version = 1
    while fs.exists(spark, f"{folder}/version={version}/_SUCCESS"):
        version += 1
    rows = spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/version={version}")
    return version


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One stored version of a map: at most one row per slot."""
    return spark.read.parquet(f"{folder}/version={version}")


def bytes_per_slot(records: DataFrame) -> dict[int, int]:
    """Total ``size`` per ``virtual_slot``, one entry per slot in use."""
    return dict(records.groupBy("virtual_slot").agg(F.sum("size")).collect())


def sharded(docs: DataFrame, shards: int, map_folder: str, key: str = "doc_id", text: str = "text",
            slots: int = SLOTS) -> DataFrame:
    """(key, size, text_crc32, virtual_slot, shard, place) per row of ``docs``.

    ``size`` is the UTF-8 bytes of the text plus 1 (null: none), ``place`` the row's
    position in its shard, gapless from 0.  The map is stored below ``map_folder``; where
    that holds one, it is edited.  Rows of one key share a shard."""
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    records = written(docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), slot_of(F.col(key), slots).alias("virtual_slot"),
        # splits a slot that one key fills
        F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).alias("part")), "records")
    last = 0
    while fs.exists(spark, f"{map_folder}/version={last + 1}/_SUCCESS"):
        last += 1
    current = dict(load_map(spark, map_folder, last).collect()) if last else None
    version = save_map(spark, map_folder, assign(bytes_per_slot(records), shards, current))

    counts = records.groupBy("virtual_slot", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(counts.join(load_map(spark, map_folder, version), "virtual_slot").select(
        "virtual_slot", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "shard-offsets")
    rank = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy("key", "text_crc32"))
    ranked = records.withColumn("rank", rank - 1)
    return ranked.join(offsets, ["virtual_slot", "part"]).select(
        F.col("key").alias(key), "size", "text_crc32", "virtual_slot", "shard",
        (F.col("offset") + F.col("rank")).cast("long").alias("place"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard of 16, which hold near equal bytes, and its place there."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = sharded(docs, 16, work_root(spark, "shard-map"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
