"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, per bit, the majority vote of the hashes of a text's word
shingles, so similar texts differ in few bits.  Fingerprints within ``max_bits``
of each other are linked, and linked documents form one group.

Only distinct fingerprints are compared.  Cut into ``2 * max_bits`` blocks, two
fingerprints within ``max_bits`` agree on at least half of the blocks, so each is
filed under every choice of half its blocks and near ones meet at least once.
Within a file, a table of distances to fixed reference fingerprints (pivots) rules
pairs out: the distances of near fingerprints to any pivot differ by ``max_bits`` at
most.  What survives is verified bit by bit.  A file yields a spanning forest of its
links, never all pairs, so a large family of near copies costs a row per member.
A file of more than ``MOST_IN_FILE`` fingerprints is divided: of ``max_bits + 1`` pieces that
all bits are dealt to, near fingerprints share at least one, so each is filed under every piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.components import star_links
from tidepool.session import written

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
MOST_IN_FILE = 1 << 12
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, np.uint64)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words.

    Words are split at ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        span = zip(starts[i:i + SHINGLES_AT_ONCE], stops[i:i + SHINGLES_AT_ONCE])
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in span])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def near_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between distinct fingerprints, as (larger, smaller)."""
    prints = np.sort(prints)
    bits = prints.view(np.uint64)
    to_pivots = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    rest, links = np.arange(len(prints)), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.abs(to_pivots[rest] - to_pivots[at]).max(axis=1) <= max_bits
            close[close] = np.bitwise_count(bits[rest[close]] ^ bits[at]) <= max_bits
            found, rest = rest[close], rest[~close]
            links += [(int(max(prints[at], prints[x])), int(min(prints[at], prints[x]))) for x in found]
            reached += found.tolist()
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int, most_in_file: int = MOST_IN_FILE) -> DataFrame:
    """Links (high, low) that join every group of near fingerprints.

    ``prints`` has one row per distinct ``fingerprint``."""
    blocks, tasks = 2 * max_bits, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block_masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]

    def filed_by(masks: list[int]) -> Column:
        bits = [F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks]
        return F.array(*bits)

    chosen = filed_by([sum(half) for half in combinations(block_masks, max_bits)])
    filed = prints.select("fingerprint").repartition(tasks, "fingerprint").select(
        "fingerprint", F.explode(F.array_distinct(chosen)).alias("file"))
    large = filed.groupBy("file").count().where(F.col("count") > most_in_file).select("file")
    pieces = filed_by([sum(1 << bit for bit in range(i, 64, max_bits + 1)) for i in range(max_bits + 1)])
    divided = filed.join(large, "file", "left_semi").select("fingerprint", "file", F.posexplode(pieces).alias("piece", "bits"))
    whole = filed.join(large, "file", "left_anti").groupBy("file")
    parts = divided.repartition(tasks, "file", "piece", "bits").groupBy("file", "piece", "bits")
    files = reduce(DataFrame.union, [group.agg(F.collect_list("fingerprint").alias("prints")).select("prints")
                                     for group in (whole, parts)]).where("size(prints) > 1")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([x for p in batch["prints"] for x in near_links(np.asarray(p), max_bits)],
                               columns=["high", "low"], dtype=np.int64)

    return files.select("prints").mapInPandas(link, "high long, low long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(key, fingerprint, group) per row of ``docs``; ``group`` is the smallest
    key that can be reached over links, the row's own included.

    A null or empty text has fingerprint 0 and is linked like any other.  Rows
    may repeat.  A null key never names a group; a group of nulls has none."""
    marked = written(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")),
                     "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    stars, _ = star_links(linked_fingerprints(prints, max_bits))
    rooted = prints.join(stars, F.col("fingerprint") == F.col("high"), "left").select(
        "fingerprint", "first", F.coalesce("low", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group"))
    of_print = rooted.join(groups, "root").select("fingerprint", "group")
    return marked.join(of_print, "fingerprint").select(F.col("key").alias(key), "fingerprint", "group")


def one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id",
                  shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the
    smallest key (a null key first), and of equal keys that with the smallest
    text hash."""
    name = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    named = docs.select(name.alias("name"), F.col(text).alias("text"))
    kept = near_duplicates(named, "text", "name", shingle, max_bits).where("name = `group`").select("name").distinct()
    rows = docs.select(name.alias("name"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(kept, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def documents_by_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and its group of near copies."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("group").alias("component_id"))
