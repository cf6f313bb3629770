"""Chat training examples from every participant's perspective.

A dialogue is rendered once per speaker: that speaker's turns become the assistant's,
all others are users with their names, system turns stay as they are.  A mask gives the
character ranges of the assistant's turns, end marker included, so that training learns
only what this speaker said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SYSTEM = "system"
ASSISTANT = "<|assistant|>\n"
END = "<|end|>"
LAST = (1 << 63) - 1


def _head(role: Column) -> Column:
    """The marker before a turn of anyone but the assistant."""
    return F.when(role == SYSTEM, "<|system|>\n").otherwise(F.concat(F.lit("<|user name="), role, F.lit("|>\n")))


def _plain(turn: Column) -> Column:
    """A turn of anyone but the assistant."""
    return F.concat(_head(turn["role"]), turn["text"], F.lit(END + "\n"))


def _length(turns: Column) -> Column:
    """Characters of turns rendered without an assistant."""
    return F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + F.char_length(_plain(t)))


def _rendered(opening: Column, turns: Column, speaker: Column) -> tuple[Column, Column]:
    """Text and mask of turns after an opening, with one speaker as the assistant.

    Each turn knows where it would stand without an assistant; every earlier turn of the
    speaker moves it by the difference between the two markers."""
    def turn(t: Column) -> Column:
        return F.when(t["role"] == speaker, F.concat(F.lit(ASSISTANT), t["text"], F.lit(END + "\n"))).otherwise(_plain(t))

    def span(t: Column, nth: Column) -> Column:
        begin = _length(opening) + t["at"] + nth * (len(ASSISTANT) - F.char_length(_head(speaker))) + len(ASSISTANT)
        return F.struct(begin.cast("int").alias("start"),
                        (begin + F.char_length(t["text"]) + len(END)).cast("int").alias("end"))

    text = F.array_join(F.concat(F.transform(opening, _plain), F.transform(turns, turn)), "")
    return text, F.transform(F.filter(turns, lambda t: t["role"] == speaker), span)


def _views(parts: DataFrame) -> DataFrame:
    """One row per part and speaker of its whole dialogue, with the ``opening`` turns that
    earlier parts hold and the ``offset`` of the part in the speaker's dialogue.

    Only lengths, names and opening turns of a dialogue meet in one task, not its texts."""
    roles = F.transform("turns", lambda t: t["role"])
    first = F.array_position(F.transform(roles, lambda r: r != SYSTEM), True).cast("int")
    short = parts.select("dialogue", "place", roles.alias("roles"), _length(F.col("turns")).alias("length"),
                         (first > 0).alias("spoken"),
                         F.when(first > 0, F.slice("turns", 1, first - 1)).otherwise(F.col("turns")).alias("lead"))
    whole = Window.partitionBy("dialogue")
    before = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    opened = short.withColumn("lead", F.when(~F.coalesce(F.max("spoken").over(before), F.lit(False)), F.col("lead")))
    known = opened.select(
        "dialogue", "place", "roles", "length", F.flatten(F.collect_list("lead").over(before)).alias("opening"),
        F.flatten(F.collect_set(F.array_distinct("roles")).over(whole)).alias("speakers"))
    each = known.select("dialogue", "place", "roles", "length", "opening", F.explode(
        F.array_remove(F.array_distinct("speakers"), SYSTEM)).alias("speaker"))
    own = F.size(F.filter("roles", lambda r: r == F.col("speaker")))
    length = F.col("length") + own * (len(ASSISTANT) - F.char_length(_head(F.col("speaker"))))
    earlier = Window.partitionBy("dialogue", "speaker").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return each.select("dialogue", "place", "speaker", "opening",
                       F.coalesce(F.sum(length).over(earlier), F.lit(0)).alias("offset"))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", part_turns: int | None = None) -> DataFrame:
    """One row per conversation, part and speaker: ``conversation``, ``part``, ``speaker``,
    ``n_turns``, ``text``, ``mask`` (character ranges, end exclusive), ``opening`` and ``offset``.

    A conversation is one part, however long it is.  With ``part_turns`` it is divided at every
    so many turn numbers, for dialogues too long for one row (2 GB).  Every part is rendered for
    every speaker of the whole conversation, and begins with the system turns that open the conversation: the first ``opening`` characters
    of ``text`` repeat those of earlier parts.  What follows them stands at ``offset`` in the
    speaker's whole dialogue, so that the parts join up to it.

    Turns of equal numbers are ordered by role and text, turns without a number come last, and
    a row that is repeated counts once.  A turn without a conversation is a dialogue of its own.
    A null role is the speaker ``unknown``, a null text is empty.  Marker brackets inside texts
    and names are broken up, so no text can pose as a turn."""
    def plain(c: Column) -> Column:
        return F.replace(c, F.lit("<|"), F.lit("< |"))

    said = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        plain(F.coalesce(F.col(role), F.lit("unknown"))).alias("role"),
        plain(F.coalesce(F.col(text), F.lit(""))).alias("text")).distinct()
    alone = F.when(F.col("conversation").isNull(), F.xxhash64("turn", "role", "text"))
    place = F.lit(0) if part_turns is None else F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(LAST))
    placed = said.select(F.struct("conversation", alone.alias("alone")).alias("dialogue"),
                         place.cast("long").alias("place"), F.col("turn").isNull().alias("late"), "turn", "role", "text")
    earlier = Window.partitionBy("dialogue", "place").orderBy("late", "turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, -1)
    length = F.char_length(_plain(F.struct("role", "text"))).cast("long")
    parts = placed.withColumn("at", F.coalesce(F.sum(length).over(earlier), F.lit(0))).groupBy("dialogue", "place").agg(
        F.array_sort(F.collect_list(F.struct("late", "turn", "role", "text", "at"))).alias("turns"))
    each = parts.join(_views(parts), ["dialogue", "place"])
    rendered, mask = _rendered(F.col("opening"), F.col("turns"), F.col("speaker"))
    return each.select(
        "dialogue.conversation", F.when(F.col("place") < LAST, F.col("place")).alias("part"), "speaker",
        F.size("turns").alias("n_turns"), rendered.alias("text"), mask.alias("mask"),
        _length(F.col("opening")).alias("opening"), "offset")


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from the perspective of each of its speakers."""
    found = perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
    return found.withColumnRenamed("conversation", "conv_id")
