"""Rule-based text quality filtering as a short-circuit cascade.

A document is rejected by the first rule it fails, and later rules are not evaluated
for it.  The order is chosen from a sample: every rule is timed and its rejections are
counted, and the rules run from most to fewest rejections per second.  The order
decides the cost and which of several failed rules is named; a document is kept exactly
if it passes all rules.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import written

SPACES = r"[ \x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The words of a text: its runs of anything but ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def _n_dup_lines(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _n_repeat_words(text: Column, words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that the text holds more than once."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = _let(placed, lambda p: F.filter(p, lambda x, i: (
            F.coalesce(F.get(p, i - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(p, i + 1)["hash"] == x["hash"], F.lit(False)))))
        starts = F.array_sort(F.transform(again, lambda x: x["at"]))
        return _let(starts, lambda s: _total(F.transform(s, lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW))))))

    repeated = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(0).cast("long")


def _n_stuttered(text: Column, words: Column) -> Column:
    """Words equal to the word before them."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: a == b)
    return F.size(F.filter(pairs, lambda same: same)).cast("long")


def _n_chars(text: Column) -> Column:
    return F.coalesce(F.char_length(text), F.lit(0)).cast("long")


#: What is reported about every document, each from the text and its words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: _total(F.transform(words, F.char_length)),
    "n_symbols": lambda text, words: F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long"),
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
}
#: What only rules look at, taken from documents that are still alive.
DETAILS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_stuttered": _n_stuttered,
    "n_letters": lambda text, words: (_n_chars(text) - _n_chars(F.regexp_replace(text, r"[\p{L}\p{M}]+", ""))),
    "n_broken": lambda text, words: F.coalesce(
        F.regexp_count(text, F.lit(r"[\x00-\x08\x0E-\x1F\x7F\uFFFD]")), F.lit(0)).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """``failed`` takes the measures by name and says whether a document fails."""

    name: str
    failed: Callable[[Mapping[str, Column]], Column]


#: Too short to teach anything, or mostly repeating itself.
BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 40 * m["n_words"]),
    Rule("stuttering", lambda m: 2 * m["n_stuttered"] > m["n_words"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("broken_characters", lambda m: 100 * m["n_broken"] > m["word_chars"]),
)


def first_failed(rules: Sequence[Rule], measures: Mapping[str, Column]) -> Column:
    """The name of the first rule that a document fails, or null."""
    return F.coalesce(*[F.when(rule.failed(measures), F.lit(rule.name)) for rule in rules])


def _verdict(rules: Sequence[Rule], text: Column, words: Column, known: Sequence[str] = ()) -> Column:
    """The first of ``rules`` that a text fails, or null.  Measures are taken only as rules
    need them, but for ``known`` ones, which are columns."""
    taken = {name: measure(text, words) for name, measure in {**MEASURES, **DETAILS}.items() if name not in known}
    return first_failed(rules, taken | {name: F.col(name) for name in known})


def rejected_by(text: Column, rules: Sequence[Rule]) -> Column:
    """The first of ``rules`` that a text fails, or null; later rules do not look at it."""
    return _let(words(text), lambda found: _verdict(rules, text, found))


def measured(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """``docs`` with one column per measure; columns of those names are replaced.
    A null text has no words.  With ``rules``, ``rejected_by`` names the first that a document fails."""
    new = [*MEASURES, *(["rejected_by"] if rules else [])]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new]).alias("row"),
                       F.col(text).alias("text"), words(F.col(text)).alias("words"))
    found = rows.select("*", *[m(F.col("text"), F.col("words")).alias(n) for n, m in MEASURES.items()])
    verdict = [_verdict(rules, F.col("text"), F.col("words"), list(MEASURES)).alias("rejected_by")] if rules else []
    return found.select("row.*", *MEASURES, *verdict)


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", known: Sequence[str] = (),
                  sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """``rules`` by rejections per second, highest first, on about ``sample_rows`` documents.

    The time of a job that only splits the texts into words is taken off, so what counts is a
    rule's own work.  ``known`` measures cost nothing, because they are taken anyway.  Gains
    within a factor of about four count as equal; equal rules keep their order, and rules that
    reject nothing come last."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    chosen = docs.select(F.col(text).alias("text")).sample(share, seed)
    if known:
        chosen = measured(chosen)
    sample = written(chosen.repartition(1), "quality-sample").withColumn("words", words(F.col("text")))

    def run(found: Column) -> tuple[int, float]:
        """Documents found, and the seconds it took, compiling left out."""
        count = sample.select(F.count(F.when(F.size("words") >= 0, found)))
        count.first()
        start = time.perf_counter()
        return count.first()[0], time.perf_counter() - start

    _, idle = run(F.lit(1))

    def gain(rule: Rule) -> float:
        n, seconds = run(_verdict([rule], F.col("text"), F.col("words"), known))
        return round(math.log(n / max(seconds - idle, 0.01), 4)) if n else -math.inf

    return sorted(rules, key=gain, reverse=True)


def accepted(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all ``rules``, which run as a cascade in the best order."""
    return docs.where(rejected_by(F.col(text), cascade_order(docs, rules, text)).isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures, whether it fails a base rule, whether it is kept, and
    the rule that rejected it.  Rules that need more than these measures look only at documents
    that all rules before them let pass."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = measured(docs, rules=cascade_order(docs, known=list(MEASURES))).drop("text")
    return found.select(
        "doc_id", *MEASURES, first_failed(BASE_RULES, {name: F.col(name) for name in MEASURES}).isNotNull().alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"), "rejected_by")
