"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the words in proportion to its weight, but at most
``max_epochs`` times what it holds; what a capped source cannot take is shared out
again among the others by weight, until no target is above its cap.

A source whose target is 2.4 times its size gives every document twice, and a
seeded draw of documents, 0.4 times its size together, once more.  The draw
carries what it is short of or over from document to document, from long to short
ones.  Documents of a length that is rare in their source are drawn first, all in
one go, and the others make up for what those are short or over.  The others are
drawn in blocks of a few hundred documents of like length, each of which ends within
about a document of its share, so a source of any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import written

BLOCK = 256
WEIGHT = "decimal(20,6)"


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its total ``size`` and ``weight``.

    The targets share out the sum of all sizes.  A source without a weight, or with
    a weight of 0, gets nothing."""
    rows = sizes.withColumns({"cap": F.col("size") * max_epochs, "weight": F.coalesce("weight", F.lit(0)).cast(WEIGHT)})
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    level, before = 0.0, None
    while level != before:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        capped, weight = rows.agg(F.sum(F.when(full & (F.col("weight") > 0), F.col("cap"))),
                                  F.sum(F.when(~full, F.col("weight")))).first()
        before = level
        if weight:
            level = max(level, float(total - (capped or 0)) / float(weight))
    return rows.withColumn("target", F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight"))).drop("cap")


def _draw(units: Column, share: Column, size: Column) -> Column:
    """(taken, drawn): size and names of the units drawn, to be ``share`` of ``size`` together.

    ``size`` may exceed that of ``units``: the rest is drawn later.  A unit that only leaves
    a target out of reach, taken or not, goes the way that ends nearer to it."""
    start = F.struct(F.lit(0.0).alias("seen"), F.lit(0.0).alias("taken"), F.array().cast("array<long>").alias("drawn"))

    def step(state: Column, unit: Column) -> Column:
        seen = state["seen"] + unit["size"]
        left = share * size - state["taken"]
        over = F.greatest(F.lit(0.0), unit["size"] - left)
        under = F.greatest(F.lit(0.0), left - (size - seen))
        take = F.when(over != under, over < under).otherwise(
            share * seen - state["taken"] > unit["luck"] * unit["size"])
        return F.struct(seen.alias("seen"), F.when(take, state["taken"] + unit["size"]).otherwise(state["taken"]).alias("taken"),
                        F.when(take, F.array_append(state["drawn"], unit["name"])).otherwise(state["drawn"]).alias("drawn"))

    return F.aggregate(units, start, step, lambda x: F.struct(x["taken"].alias("taken"), x["drawn"].alias("drawn")))


def _drawn(units: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn``: the names of ``units`` that make up the ``share`` of each source in ``plan``."""
    length = F.floor(F.log2("size"))
    kinds = units.where("size > 0").groupBy("source", length.alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("kind_size"))
    kinds = written(kinds.join(plan.where("share > 0"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("length").alias("of_length"), "kind_size", "source_size", "share", (F.col("n") < BLOCK).alias("rare"),
        F.ceil(F.col("n") / BLOCK).alias("blocks")), "mix-lengths")
    in_kind = F.col("source").eqNullSafe(F.col("of")) & (length == F.col("of_length"))
    luck = 0.25 + F.pmod(F.xxhash64("name"), F.lit(1 << 20)) / F.lit(float(1 << 21))
    listed = F.sort_array(F.collect_list(F.struct(
        F.col("size").cast("double").alias("size"), "name", luck.alias("luck"))), asc=False).alias("units")
    of_kind = units.where("size > 0").join(kinds, in_kind)

    first = written(of_kind.where("rare").groupBy("of", "share", "source_size").agg(listed).select(
        "of", _draw(F.col("units"), F.col("share"), F.col("source_size").cast("double")).alias("first")).select(
        "of", "first.*"), "mix-rare")
    left = kinds.groupBy("of", "share", "source_size").agg(
        F.coalesce(F.sum(F.when(~F.col("rare"), F.col("kind_size"))), F.lit(0)).alias("rest")).where("rest > 0")
    taken = first.select(F.col("of").alias("first_of"), "taken")
    missing = F.col("share") * F.col("source_size") - F.coalesce("taken", F.lit(0.0))
    shares = written(left.join(taken, F.col("of").eqNullSafe(F.col("first_of")), "left").select(
        F.col("of").alias("rest_of"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), missing / F.col("rest"))).alias("rest_share")),
        "mix-shares")
    blocks = of_kind.where("not rare").join(shares, F.col("of").eqNullSafe(F.col("rest_of"))).groupBy(
        "of", "of_length", F.pmod("name", "blocks").alias("block"), "rest_share").agg(
        listed, F.sum("size").cast("double").alias("block_size"))
    others = blocks.select(F.explode(_draw(F.col("units"), F.col("rest_share"), F.col("block_size"))["drawn"]).alias("drawn"))
    return others.union(first.select(F.explode("drawn")))


def repetitions(docs: DataFrame, weights: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                text: str = "text", max_epochs: int = 3, seed: int = 11) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``size``, its source's ``source_size``
    and ``target``, and ``repeats``: how often the mix takes it.

    ``weights`` has one (source, weight) row per source; null is a source of its own.
    Rows equal in source, key and text are taken equally often.  An empty document
    costs nothing and follows its source's whole repetitions."""
    name = F.xxhash64(F.lit(seed), F.col(source), F.col(key), F.col(text))
    named = docs.select(name.alias("name"), F.col(source).alias("source"), size.alias("size"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    units = written(named.groupBy("source", "name").agg(F.sum("size").alias("size")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("size"))
    weights = weights.select(F.col("source").alias("of"), "weight")
    weighted = written(sizes.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-sources")
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    plan = written(source_targets(weighted, max_epochs).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target",
        F.floor(epochs).alias("whole"), (epochs - F.floor(epochs)).alias("share")), "mix-plan")
    in_plan = F.col("source").eqNullSafe(F.col("of"))
    return named.join(plan, in_plan).join(_drawn(units, plan), F.col("name") == F.col("drawn"), "left").select(
        "row", "size", "source_size", "target",
        (F.col("whole") + F.col("drawn").isNotNull().cast("long")).alias("repeats"))


def n_words(text: str) -> Column:
    """Words of a text column: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights dealt in turn to the sources of ``docs`` by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    return docs.select(F.col(source).alias("source")).distinct().select(
        "source", F.get(F.array(*map(F.lit, weights)), F.pmod(place - 1, len(weights)).cast("int")).alias("weight"))


def mixed_documents(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    taken = repetitions(docs, weights, n_words("text")).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    found = repetitions(docs, rotating_weights(docs), n_words("text"))
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
