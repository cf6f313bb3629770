"""Benchmark passages in documents, found by winnowing.

A benchmark item leaks into a document where ``WINDOW`` of its words stand there in
a row; an item of fewer words leaks where it stands whole.  Of every ``WINDOW - GRAM
+ 1`` consecutive word ``GRAM``-grams the one with the smallest hash is kept (the last
of equals), so two texts that share ``WINDOW`` words in a row keep the same gram at
the same place in them.  Kept grams of documents and items are joined, and every hit
is extended word by word in both directions, which also rejects hash collisions.
Items shorter than a window are looked up by the hash of all their words.

A bitmap of fixed size over the items' hashes drops most grams of the documents
before the join; it can let a needless gram through, but never loses one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import written

WINDOW = 10
GRAM = 5
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
BITMAP_BITS = 1 << 24
BUCKET_BITS = 1 << 15  # bits that Spark's bitmap aggregate holds per group
PIECE = 1 << 20

_random = np.random.default_rng(17)
#: Factors of hashes: one per byte value (0 where the byte ends a word), per place in a word and in a gram.
BYTE = _random.integers(1, 2**64, 256, np.uint64) | np.uint64(1)
BYTE[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
BYTE[65:91] = BYTE[97:123]
IN_WORD = _random.integers(1, 2**64, 4096, np.uint64) | np.uint64(1)
IN_GRAM = _random.integers(1, 2**64, WINDOW, np.uint64) | np.uint64(1)


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of about ``PIECE`` bytes that end at a blank, so words stay whole."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE) if start + PIECE < len(data) else -1
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order; A-Z count as a-z."""
    found = [np.empty(0, np.uint64)]
    for piece in _pieces((text or "").encode()):
        factors = BYTE[np.frombuffer(piece, np.uint8)]
        inside = np.concatenate([[False], factors != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            at = np.flatnonzero(inside[1:-1])
            factors = factors[at] * IN_WORD[(at - np.repeat(starts, lengths)) % len(IN_WORD)]
            found.append(np.add.reduceat(factors, np.cumsum(lengths) - lengths))
    return np.concatenate(found)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += (words[i:i + n] ^ (words[i:i + n] >> np.uint64(29))) * IN_GRAM[i]
    return (total ^ (total >> np.uint64(32))) * IN_GRAM[0]


def winnowed(words: np.ndarray) -> np.ndarray:
    """Places of the ``GRAM``-grams that winnowing keeps."""
    grams = gram_hashes(words, GRAM)
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64)
    best, at = grams[:n].copy(), np.arange(n)
    for i in range(1, WINDOW - GRAM + 1):
        other = grams[i:i + n]
        lower = other <= best
        best[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + i
    return np.unique(at)


def marks(text: str | None, short: Sequence[int] | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of words, then hashes and places of the grams to look up.

    ``short`` holds the lengths of items below a window, for which a document looks
    up all its grams of these lengths; None marks an item, by its own length."""
    words = word_hashes(text)
    if short is None:
        short = [len(words)] if 0 < len(words) < WINDOW else []
    at = [winnowed(words)]
    hashes = [gram_hashes(words, GRAM)[at[0]]]
    for size in short:
        hashes.append(gram_hashes(words, size) ^ IN_WORD[size])
        at.append(np.arange(len(hashes[-1])))
    return len(words), np.concatenate(hashes).view(np.int64), np.concatenate(at)


def _marked(text: Column, short: Sequence[int] | None = None, bitmap: np.ndarray | None = None) -> Column:
    @F.pandas_udf("n_words long, grams array<long>, places array<int>")
    def mark(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n, grams, places = marks(text, short)
            if bitmap is not None:
                slots = grams & (BITMAP_BITS - 1)
                known = (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
                grams, places = grams[known], places[known]
            rows.append((n, grams, places))
        return pd.DataFrame(rows, columns=["n_words", "grams", "places"])

    return mark(text)


def _bitmap(grams: DataFrame) -> np.ndarray:
    """One bit per possible low end of a hash, set where ``grams`` has it: 2 MB at any input."""
    slots = grams.select(F.col("gram").bitwiseAND(F.lit(BITMAP_BITS - 1)).alias("slot")).distinct()
    parts = slots.groupBy(F.floor(F.col("slot") / BUCKET_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BUCKET_BITS).alias("bits"))
    found = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        found[part * (BUCKET_BITS // 8):][:len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def shared_spans(words: Sequence[str], item: Sequence[str], shifts: Sequence[int]) -> list[tuple[int, int]]:
    """Maximal runs of words equal in both, at each shift of the item, that hold a window of the item."""
    least, found = min(WINDOW, len(item)), []
    for shift in sorted(shifts):
        run = 0
        for i in range(max(0, -shift), min(len(item), len(words) - shift) + 1):
            if i < len(item) and i + shift < len(words) and item[i] == words[i + shift]:
                run += 1
            else:
                if run >= least:
                    found.append((i + shift - run, i + shift))
                run = 0
    return found


EXTENDED = "n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def _extend(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
    rows = []
    for text, hit in zip(texts, hits):
        words, items, spans, merged = WORD.findall(text.translate(UPPER_TO_LOWER)), set(), [], []
        for one in hit if hit is not None else ():
            found = shared_spans(words, WORD.findall(one["text"].translate(UPPER_TO_LOWER)), one["shifts"])
            if found:
                items.add(one["item"])
                spans += found
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        rows.append((sum(b - a for a, b in merged), sorted(x for x in items if x is not None),
                     [{"start": a, "end": b} for a, b in merged]))
    return pd.DataFrame(rows, columns=["n_hit", "items", "spans"])


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``n_words``, ``n_hit`` (words inside leaked
    windows), ``items`` (ids of the leaked items as sorted strings) and ``spans`` (merged
    word ranges, end exclusive).

    Both tables have their text in column ``text``.  A null text has no words; an item
    without words leaks nowhere, and one without an id counts its words but is not listed."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(
        "text IS NOT NULL").distinct()
    grams = items.select("item", "text", _marked(F.col("text")).alias("m")).select(
        "item", "text", "m.n_words", F.explode(F.arrays_zip("m.grams", "m.places")).alias("g"))
    grams = written(grams.select("item", "text", "n_words", F.col("g.grams").alias("gram"),
                                 F.col("g.places").alias("item_at")), "benchmark-grams")
    short = [r[0] for r in grams.where(f"n_words < {WINDOW}").select("n_words").distinct().collect()]

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    marked = docs.select(row.alias("row"), _marked(F.col(text), short, _bitmap(grams)).alias("m"))
    scanned = written(marked.select("row", "m.*", F.when(F.size("m.grams") > 0, F.xxhash64(f"row.{text}")).alias("name")),
                      "marked-documents")
    suspects = scanned.where("name IS NOT NULL")

    places = suspects.select("name", F.explode(F.arrays_zip("grams", "places")).alias("g")).select(
        "name", F.col("g.grams").alias("gram"), F.col("g.places").alias("at"))
    hits = places.join(grams, "gram").groupBy("name", "item", "text").agg(
        F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    by_name = hits.groupBy("name").agg(F.collect_list(F.struct("item", "text", "shifts")).alias("hits"))
    extended = suspects.join(by_name, "name").select(
        "row", "n_words", F.pandas_udf(_extend, EXTENDED)(f"row.{text}", "hits").alias("e")).select("row", "n_words", "e.*")
    clean = scanned.where("name IS NULL").unionByName(suspects.join(by_name, "name", "left_anti"))
    return extended.unionByName(clean.select(
        "row", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans")))


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no benchmark item leaks."""
    return leaks(docs, benchmark).where("n_hit = 0").select("row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, those inside leaked windows, and the items that leak into it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
