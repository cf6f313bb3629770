"""Toxicity scores by weak supervision.

Many voters look at a text, each for one word (lexicon) or one way that words begin
(pattern).  Besides a given lexicon they are mined from labelled documents.  One more voter
speaks for clean texts: it fires where none of the others does.  A generative label model then estimates, without looking at the labels again, how often
each voter fires on toxic and on clean texts and how voters that fire together overlap,
and gives each training document a posterior.  A linear classifier trained on the
posteriors scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import written

#: Common insults and swear words of English, German, French and Spanish, which vote without
#: having been seen in labelled documents.
LEXICON = tuple("""
    asshole bastard bitch bullshit crap cunt dickhead dumbass fool fuck fucking idiot imbecile jerk moron scum scumbag
    shit slut stupid whore
    arsch arschloch blödmann drecksau dummkopf fotze hurensohn idiotin miststück scheiße scheißkerl schlampe schwein
    trottel vollidiot wichser
    abruti bâtard con connard connasse crétin débile enculé imbécile merde ordure pute salaud salope
    cabrón capullo estúpido gilipollas hijoputa idiota imbécil maricón mierda pendejo puta puto zorra
    """.split())
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 8)
CACHED_WORDS = 1 << 19
SAME_EVIDENCE = 0.5  # correlation from which two voters are taken to see the same thing


def word_terms(word: str) -> list[str]:
    """The terms of a word: itself, and its beginnings marked with a dash."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))]


class TermFinder(dict):
    """Numbers of the known terms of words, kept per word up to a fixed number of words."""

    def __init__(self, terms: Sequence[str]):
        super().__init__()
        self.number = {term: i for i, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.number[t] for t in word_terms(word) if t in self.number)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def find(self, text: str | None) -> list[int]:
        """Numbers of the terms in a text, each once; null has none."""
        return sorted(set().union(*map(self.__getitem__, set(WORD.findall((text or "").lower())))))


def _matrix(rows: Sequence[Iterable[int]], width: int) -> np.ndarray:
    found = np.zeros((len(rows), width), bool)
    for i, row in enumerate(rows):
        found[i, list(row)] = True
    return found


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """The probability that each document is toxic, from ``votes`` (documents x voters).

    Expectation maximisation over how often each voter fires on either class; a silent
    voter abstains, and where all are silent a voter for clean texts fires.  A voter counts less the more it fires together with others beyond
    what the class explains."""
    any_vote = votes.any(axis=1)
    votes = np.column_stack([votes, ~any_vote])
    toxic = np.where(any_vote, 0.9, prior / 10)
    for _ in range(rounds):
        on_toxic = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        on_clean = ((1 - toxic) @ votes + 0.01) / ((1 - toxic).sum() + 1)
        rest = votes - np.outer(toxic, on_toxic) - np.outer(1 - toxic, on_clean)
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        overlap = (rest.T @ rest) / np.outer(spread, spread)
        overlap[overlap < SAME_EVIDENCE] = 0
        np.fill_diagonal(overlap, 1)
        share = 1 / overlap.sum(axis=1)
        fired = np.log(on_toxic / on_clean) * share
        odds = np.log(prior / (1 - prior)) + votes @ fired
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 1e-5, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last (Adam on all rows)."""
    rows = np.hstack([features, np.ones((len(features), 1))]).astype(np.float32)
    weights, mean, square = np.zeros((3, rows.shape[1]))
    for step in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-np.clip(rows @ weights.astype(np.float32), -30, 30))) - target
        slope = miss.astype(np.float32) @ rows / len(rows) + ridge * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights = weights - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over terms."""

    weights: Mapping[str, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """The probability that a text column is toxic; a null text counts as empty."""
        terms, weights, intercept = list(self.weights), np.array([*self.weights.values(), 0.0]), self.intercept
        finder = TermFinder(terms)

        def score(texts: pd.Series) -> pd.Series:
            odds = np.array([intercept + weights[finder.find(t)].sum() for t in texts])
            return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return F.pandas_udf(score, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
        max_labelled: int = 12000, voters: int = 200, terms: int = 1000, lexicon: Sequence[str] = LEXICON) -> ToxicityModel:
    """Fit the voters, the label model and the classifier.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their key, so
    the cost of fitting does not grow.  A document that is labelled twice counts twice, and
    texts are read whole, however long.  Without any labelled document only the lexicon votes
    and the model scores by it."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), (F.col(label) > 0).cast("int").alias("toxic")).orderBy(
        F.xxhash64("key"), "key").limit(max_labelled)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = written(rows.join(F.broadcast(chosen), "key").repartition(16, "key"), "labelled-documents")

    def all_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list({t for w in set(WORD.findall((x or "").lower())) for t in word_terms(w)}) for x in texts])

    n, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (n_toxic + 1) / (n + 10)
    counted = sample.select("toxic", F.explode(F.pandas_udf(all_terms, "array<string>")("text")).alias("term")).groupBy(
        "term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits")).where("n >= 8")
    excess = (F.col("hits") - prior * F.col("n")) / F.sqrt(F.col("n"))
    # four standard deviations more often in toxic documents than by chance
    telling = counted.where(excess >= 4 * (prior * (1 - prior)) ** 0.5).orderBy(
        excess.desc(), "term").limit(terms).toPandas()

    precise = telling[(telling["hits"] >= 8) & (telling["hits"] >= 0.9 * telling["n"])]["term"]
    voting = list(dict.fromkeys([*lexicon, *precise[:voters]]))
    known = list(dict.fromkeys([*voting, *telling["term"]]))
    finder = TermFinder(known)
    found = sample.select(F.pandas_udf(lambda texts: pd.Series([finder.find(t) for t in texts]), "array<int>")("text")
                          .alias("found")).toPandas()["found"]
    if not len(found):
        return ToxicityModel(dict.fromkeys(lexicon, 5.0), -3.0)
    features = _matrix(found, len(known))
    posteriors = label_posteriors(features[:, :len(voting)], prior)
    weights = fit_linear(features, posteriors)
    return ToxicityModel(dict(zip(known, weights.tolist())), float(weights[-1]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its score; a fifth of the keys is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
