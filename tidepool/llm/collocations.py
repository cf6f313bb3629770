"""Words that occur together more often than apart.

Texts become arrays of numbers, one per frequent word, with 0 for rare words and between
pieces of a text.  Phrases then grow by one word a level: a phrase of k words is two
neighbouring phrases of k - 1 words that overlap, and can only be frequent where both are.
The frequent neighbours go into a double-array trie that every task holds.  It advances
the states of all places of many texts at once, byte by byte of the two numbers, and
marks each place with the phrase that starts there.  The marks are counted per task and
summed, and are the numbers that the next level starts from.

Word lists and tries have a fixed greatest size.  Where there are more words, several lists
take turns over the texts; tasks hold several tries at once.  The places of the longest
phrases are only counted.  What a turn has written is removed once the next has read it, so
the disk needed does not depend on how many phrases are frequent.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property, reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.session import work_root, written

BREAK = b"."
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(UPPER + BREAKS + b"\t", UPPER.lower() + BREAK * len(BREAKS) + b" ")
MOST_WORDS = 1 << 20  # words in one list
MOST_PHRASES = 1 << 20  # phrases in one trie
TRIES_AT_ONCE = 8  # tries that a task holds
PLACES_AT_ONCE = 1 << 20  # places of texts whose states advance together
COUNTED_AT_ONCE = 1 << 19  # distinct words that a task counts before passing them on
BLOCK = 1024  # phrases whose counts are summed together
TOP_PARTS = 64


def words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, with ``BREAK`` between its pieces; null has none."""
    return (text or "").encode().translate(PLAIN).replace(BREAK, b" . ").split()


class Trie:
    """Pairs of numbers above 0 in a double array: from state ``s``, byte ``b`` leads to state
    ``base[s] + b`` if ``check`` there names ``s``; the last state's base is the number of the
    pair.  ``pairs`` are sorted and differ."""

    def __init__(self, pairs: np.ndarray):
        self.shifts = range(8 * ((int(pairs.max(initial=1)).bit_length() - 1) // 8), -1, -8)
        self.base, self.check = np.zeros(1, np.int32), np.full(257, -1, np.int32)
        if not len(pairs):
            return
        digits = np.stack([((pairs[:, i] >> s) & 255).astype(np.uint8) for i in (0, 1) for s in self.shifts], axis=1)
        changed = np.ones((len(pairs), digits.shape[1] + 1), bool)
        changed[1:, 1:] = np.logical_or.accumulate(digits[1:] != digits[:-1], axis=1)
        changed[1:, 0] = False
        depth_nodes = changed.sum(axis=0)
        nodes = changed.cumsum(axis=0, dtype=np.int32)
        nodes += (depth_nodes.cumsum() - depth_nodes - 1).astype(np.int32)
        edges = [changed[:, d + 1] for d in range(digits.shape[1])]
        parents = np.concatenate([nodes[e, d] for d, e in enumerate(edges)])
        children = np.concatenate([nodes[e, d + 1] for d, e in enumerate(edges)])
        symbols = np.concatenate([digits[e, d] for d, e in enumerate(edges)])
        bases = np.zeros(depth_nodes.sum(), np.int32)
        bases[:parents[-1] + 1] = place(parents, symbols)
        slots = np.zeros(len(bases), np.int32)
        slots[children] = bases[parents] + symbols
        self.base, self.check = np.zeros(int(slots.max()) + 1, np.int32), np.full(int(bases.max()) + 257, -1, np.int32)
        self.check[slots[children]] = slots[parents]
        self.base[slots] = bases
        self.base[slots[nodes[:, -1]]] = np.arange(1, len(pairs) + 1)

    def marks(self, numbers: np.ndarray) -> np.ndarray:
        """Per place the number (from 1, in order) of the pair that starts there, or 0."""
        marks = np.zeros(len(numbers), np.int32)
        for first in range(0, len(numbers), PLACES_AT_ONCE):
            part = numbers[first:first + PLACES_AT_ONCE + 1]
            at = np.flatnonzero((part[:-1] > 0) & (part[1:] > 0))
            state = np.zeros(len(at), np.int32)
            for i in (0, 1):
                for shift in self.shifts:
                    target = self.base[state] + ((part[at + i] >> shift) & 255)
                    known = self.check[target] == state
                    at, state = at[known], target[known]
            marks[first + at] = self.base[state]
        return marks


def place(parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """A base for each parent (numbered from 0, sorted) so that base plus symbol is never shared.

    All parents draw a base at once; where two want a slot, that with more children has it, and the
    others draw again, now and then from fresh slots."""
    starts = np.flatnonzero(np.diff(parents, prepend=-1))
    sizes, bases = np.diff(starts, append=len(parents)), np.zeros(len(starts), np.int32)
    rng, taken, waiting, low = np.random.default_rng(0), np.zeros(1, bool), np.argsort(-sizes, kind="stable"), 1
    draw = 0
    while len(waiting):
        if draw % 16 == 0:
            low, space = len(taken), int(1.5 * sizes[waiting].sum()) + 1
            taken = np.concatenate([taken, np.zeros(space + 256, bool)])
        draw += 1
        drawn = rng.integers(low, low + space, len(waiting), np.int32)
        first = np.concatenate([[0], sizes[waiting].cumsum()[:-1]])
        edges = np.repeat((starts[waiting] - first).astype(np.int32), sizes[waiting])
        edges += np.arange(len(edges), dtype=np.int32)
        slots = np.repeat(drawn, sizes[waiting]) + symbols[edges]
        owner, order = np.zeros(len(taken) - low, np.int32), np.arange(len(slots), dtype=np.int32)
        owner[slots[::-1] - low] = order[::-1]  # the first that wants a slot is written last
        free = ~taken[slots] & (owner[slots - low] == order)
        placed = np.logical_and.reduceat(free, first)
        bases[waiting[placed]] = drawn[placed]
        taken[slots[np.repeat(placed, sizes[waiting])]] = True
        waiting = waiting[~placed]
    return bases


def in_turns(rows: DataFrame, keys: list[str], most: int, by: Column) -> Iterator[tuple[pa.Table, bool]]:
    """``rows`` in tables of about ``most`` rows, sorted by ``keys``, and whether each is the last; at
    least one.  Rows equal in ``by`` share a table."""
    turns = math.ceil(rows.count() / most) or 1
    for turn in range(turns):
        found = rows.where(F.pmod(F.xxhash64(by), F.lit(turns)) == turn).toArrow()
        yield found.sort_by([(k, "ascending") for k in keys]), turn == turns - 1


class Marks:
    """Rows with ``marks``, written anew by each turn, which then removes what the turn before it wrote."""

    def __init__(self, rows: DataFrame, label: str):
        self.rows, self.label, self.path = rows.withColumn("marks", F.lit(None).cast("array<int>")), label, None

    def add(self, mark: Callable[[pa.RecordBatch], pa.ListArray], last: bool) -> None:
        """Set ``marks`` to what ``mark`` finds for a batch; places marked before stay as they are.  After
        the ``last`` turn, only the marks are left."""
        schema = self.rows.select("marks").schema if last else self.rows.schema

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                marks = mark(batch)
                earlier = batch["marks"]
                if not earlier.null_count:
                    marks = pa.ListArray.from_arrays(marks.offsets, pa.array(
                        np.maximum(marks.flatten().to_numpy(), earlier.flatten().to_numpy())))
                yield batch.set_column(batch.schema.get_field_index("marks"), "marks", marks).select(schema.names)

        spark, path = self.rows.sparkSession, work_root(self.rows.sparkSession, self.label)
        self.rows.mapInArrow(run, schema).write.parquet(path)
        self.rows = spark.read.schema(schema).parquet(path)
        if self.path:
            fs.remove(spark, self.path)
        self.path = path


def counted_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) over all ``texts`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, seen in found.items():
                del seen[BREAK]
                yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()),
                                       "word": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})
            found.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found[lang.as_py()].update(words(text.as_py()))
            if sum(map(len, found.values())) > COUNTED_AT_ONCE:
                yield from passed_on()
        yield from passed_on()

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
    return written(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")


class WordNumbers:
    """Numbers of words by language, counted from ``first``.  Dictionaries are made in the tasks that use them."""

    def __init__(self, found: pa.Table, first: int):
        self.found, self.first = found, first

    @cached_property
    def by_lang(self) -> dict[str, dict[bytes, int]]:
        numbers: defaultdict[str, dict] = defaultdict(dict)
        for i, (lang, word) in enumerate(zip(self.found["lang"], self.found["word"]), self.first):
            numbers[lang.as_py()][word.as_py()] = i
        return dict(numbers)


def numbered_words(texts: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` as ``marks`` (the number of each frequent word, else 0), and the words by number."""
    spark, number, tables = texts.sparkSession, 0, []
    marked = Marks(texts.select("lang", "text"), "word-marks")
    for found, last in in_turns(frequent, ["lang", "word"], MOST_WORDS, F.struct("lang", "word")):
        number_of = spark.sparkContext.broadcast(WordNumbers(found.select(["lang", "word"]).combine_chunks(), number + 1))

        def mark(batch: pa.RecordBatch) -> pa.ListArray:
            known, marks, ends = number_of.value.by_lang, [], [0]
            for lang, text in zip(batch["lang"], batch["text"]):
                get = known.get(lang.as_py(), {}).get
                found = words(text.as_py())
                marks.append(np.fromiter((get(word, 0) for word in found), np.int32, len(found)))
                marks.append(np.zeros(1, np.int32))  # between texts
                ends.append(ends[-1] + len(found) + 1)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(marks)))

        marked.add(mark, last)
        number_of.destroy()  # the marks are written
        found = found.append_column("number", pa.array(range(number + 1, number + 1 + len(found)), pa.int32()))
        tables.append(written(spark.createDataFrame(found), "words"))
        number += len(found)
    return marked.rows, reduce(DataFrame.union, tables)


def counted_marks(rows: DataFrame, most: int, mark: Callable[[pa.RecordBatch], pa.ListArray]) -> DataFrame:
    """(number, a) of the marks above 0 that ``mark`` finds, none of them above ``most``; tasks pass their
    counts on in blocks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(-(-(most + 1) // BLOCK) * BLOCK, np.int64)
        for batch in batches:
            found += np.bincount(mark(batch).flatten().to_numpy(), minlength=len(found))
        found[0] = 0
        blocks = found.reshape(-1, BLOCK)
        seen = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch({"block": seen, "counts": [blocks[i].tobytes() for i in seen]},
                              pa.schema({"block": pa.int64(), "counts": pa.binary()}))

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        found = sum(np.frombuffer(counts, np.int64) for counts in parts["counts"])
        seen = np.flatnonzero(found)
        return pd.DataFrame({"number": (parts["block"].iat[0] * BLOCK + seen).astype(np.int32), "a": found[seen]})

    return rows.mapInArrow(count, "block long, counts binary").groupBy("block").applyInPandas(total, "number int, a long")


def longer_phrases(marks: DataFrame, min_count: int, longest: bool) -> tuple[DataFrame | None, DataFrame]:
    """``marks`` one level up (none for the ``longest`` phrases), and the phrases marked: ``number``,
    ``left`` and ``right`` part, and count ``a``."""
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch[0].flatten().to_numpy()
            for first in range(0, len(marked), 2 * PLACES_AT_ONCE):
                at = marked[first:first + 2 * PLACES_AT_ONCE + 1].astype(np.int64)
                both = (at[:-1] > 0) & (at[1:] > 0)
                pairs, seen = np.unique(at[:-1][both] << 32 | at[1:][both], return_counts=True)
                yield pa.record_batch({"pair": pairs, "seen": np.minimum(seen, min_count).astype(np.int32)})

    spark, number, tables, counts = marks.sparkSession, 0, [], []
    frequent = written(marks.mapInArrow(neighbours, "pair long, seen int").groupBy("pair")
                       .agg(F.sum("seen").alias("seen")).where(F.col("seen") >= min_count).select("pair"), "candidates")

    def tries() -> Iterator[tuple[Broadcast, int, bool]]:
        nonlocal number
        for found, last in in_turns(frequent, ["pair"], MOST_PHRASES, F.shiftright("pair", 32)):
            pairs, before = found["pair"].to_numpy(), number
            parts = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)
            number += len(pairs)
            tables.append(written(spark.createDataFrame(pa.table({
                "number": np.arange(before + 1, number + 1, dtype=np.int32),
                "left": parts[:, 0].astype(np.int32), "right": parts[:, 1].astype(np.int32)})), "phrase-parts"))
            yield spark.sparkContext.broadcast(Trie(parts)), before, last

    up = Marks(marks.withColumnRenamed("marks", "parts"), "phrase-marks")
    for held in batched(tries(), TRIES_AT_ONCE):
        def mark(batch: pa.RecordBatch) -> pa.ListArray:
            parts = batch["parts"].flatten().to_numpy()
            marks = np.zeros(len(parts), np.int32)
            for trie, before, _ in held:
                found = trie.value.marks(parts)
                marks += np.where(found > 0, found + np.int32(before), np.int32(0))  # a phrase is in one trie
            return pa.ListArray.from_arrays(batch["parts"].offsets, pa.array(marks))

        if longest:
            counts.append(written(counted_marks(up.rows, number, mark), "phrase-counts"))
        else:
            up.add(mark, held[-1][2])
        for trie, *_ in held:
            trie.destroy()  # the marks are written or counted
    if not longest:
        counts.append(counted_marks(up.rows, number, lambda batch: batch["marks"]))
    return None if longest else up.rows, reduce(DataFrame.union, tables).join(reduce(DataFrame.union, counts), "number")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 10,
                 longest: int = 3, absorbed: int = 50) -> DataFrame:
    """Phrases of 2 to ``longest`` words found ``min_count`` times or more in texts of one language.

    Per phrase: ``lang``, ``phrase``, its count ``a``, and the cut into two parts that binds it
    least: their counts ``l`` and ``r`` and ``score``, a millionth of a * a / (l * r) rounded down;
    and ``n``, all words of the language.  A phrase is left out where a longer one that holds it is
    found at least ``absorbed`` percent as often.  Phrases do not cross punctuation or line ends.
    A null language is ``und``; null and empty texts have no words; repeated rows count each time."""
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = counted_words(texts)
    marks, units = numbered_words(texts, counts.where(F.col("n") >= min_count))
    n = F.array("n")
    word = F.col("word").cast("string")
    level = units.select("number", "lang", word.alias("phrase"), word.alias("last"),
                         F.col("n").alias("a"), n.alias("heads"), n.alias("tails"))
    found, levels = None, []
    for size in range(2, longest + 1):
        marks, pairs = longer_phrases(marks, min_count, size == longest)
        left = level.select(F.col("number").alias("left"), "lang", "phrase", "heads")
        right = level.select(F.col("number").alias("right"), "last", "tails")
        level = written(pairs.join(left, "left").join(right, "right").select(
            "number", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
            F.array_append("heads", F.col("a")).alias("heads"), F.array_prepend("tails", F.col("a")).alias("tails")), "phrases")
        levels.append(level)
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            around = longer.select(F.explode(F.array("left", "right")).alias("number"), F.col("a").alias("around"))
            around = around.groupBy("number").agg(F.max("around").alias("around"))
            level = level.join(around, "number", "left").where(
                F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True)))
        level = level.select("lang", "phrase", "a", "heads", "tails")
        found = level if found is None else found.unionByName(level)
    cuts = F.expr("""array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
        'score', (1000000BD * cast(a as decimal(19)) * cast(a as decimal(19)))
                 div (cast(heads[k - 1] as decimal(19)) * cast(tails[k] as decimal(19))),
        'k', k, 'l', heads[k - 1], 'r', tails[k])))""")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.withColumn("cut", cuts).join(F.broadcast(totals), "lang").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(docs: DataFrame, most: int = 2000) -> DataFrame:
    """The first ``most`` collocations of each language with their ``rank``, by score, count and phrase."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)).alias("part")
    ranked = collocations(docs).select("*", part)
    for groups in (["lang", "part"], ["lang"]):  # the best of each part first, so that no task sorts a language
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return top_collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
