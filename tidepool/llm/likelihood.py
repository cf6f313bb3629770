"""How likely texts are under a gated recurrent language model trained on the corpus.

Words are counted over all documents to learn from.  The most frequent ones have outputs
of their own in the network of ``recurrent``; every other word belongs to the open class
of its last two bytes, and takes its share of the class by its count plus one.  So each
word of the corpus has a probability, and what remains in a class is that of unknown words.

Training is spread over tasks: in each round every task trains the same weights on
documents of its own, and the results are averaged.  Every document to learn from is used
once, as a whole.  In scoring, the counts of frequent words are known to
every task; only rare words are looked up in a join, so no busy word meets in one task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.llm import recurrent
from tidepool.session import written

WORD_CLASSES, MEMBERS, HIDDEN = 32, 64, 16
OWN = WORD_CLASSES * MEMBERS
ENDINGS = 64
END = OWN + ENDINGS  # the end of a text is a class by itself
COMMON = 1 << 17  # at most so many words have counts that every task holds
COUNTED_AT_ONCE = 1 << 19  # counts that a task holds before passing them on
BYTES_AT_ONCE = 1 << 23  # of texts that a task splits into words, about
TOKENS_PER_TASK = 1 << 19
LANES = 256  # documents that a task trains on side by side
BLOCK = 4096
ROWS_AT_ONCE = 1024
SCORED = "row long, key {key}, n_tokens long, n_known long, log_counts double, log_share double, rare array<binary>"


def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Rows, some at a time, with the words of each one's text: split at ASCII white space, with A-Z in lower case, and
    an empty word for the end of the text.  A null text has only its end."""
    for batch in batches:
        rows = max(batch.num_rows * BYTES_AT_ONCE // (batch.nbytes + 1), 1)
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(part["text"], "")))
            ended = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
            yield part, pc.ascii_split_whitespace(ended).cast(pa.list_(pa.binary()))


def endings(words: pa.Array) -> np.ndarray:
    """The open class of each word."""
    last = pc.binary_slice(words, -2).dictionary_encode()
    classes = np.array([zlib.crc32(end) % ENDINGS for end in last.dictionary.to_pylist()], np.int64)
    return classes[last.indices.to_numpy()]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts; the empty word stands for the end of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []
        for _, words in split_texts(batches):
            found.append(pa.table(pc.value_counts(words.flatten()).flatten(), ["word", "n"]))
            if sum(map(len, found)) > COUNTED_AT_ONCE:
                summed = pa.concat_tables(found).group_by("word").aggregate([("n", "sum")])
                found = [summed.select(["word", "n_sum"]).rename_columns(["word", "n"])]
                if len(found[0]) > COUNTED_AT_ONCE // 2:
                    yield from found.pop().to_batches()
        for counts in found:
            yield from counts.to_batches()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Places of the common words, most frequent first, then that of a text's end; any other word has a place by its ending."""

    def __init__(self, common: list[tuple[bytes, int]], open_totals: np.ndarray):
        self.size = len(common)
        self.words = pa.array([*(word for word, _ in common), b""], pa.binary())
        counts = np.array([n for _, n in common], np.int64)
        own = np.arange(min(self.size, OWN))
        classes = endings(self.words[len(own):self.size])
        self.tokens = np.concatenate([own, OWN + classes, [END], OWN + np.arange(ENDINGS)])
        self.log_counts = np.concatenate([np.log10(counts + 1), np.zeros(1 + ENDINGS)])
        log_totals = np.log10(open_totals)
        self.log_shares = np.concatenate([np.zeros(len(own)), self.log_counts[len(own):self.size] - log_totals[classes], [0], -log_totals])

    def places(self, words: pa.Array) -> np.ndarray:
        found = pc.index_in(words, value_set=self.words)
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = self.size + 1 + endings(words.filter(found.is_null()))
        return places


def _flat(w: recurrent.Weights) -> np.ndarray:
    return np.concatenate([x.ravel() for x in w.values()])


def _shaped(flat: np.ndarray, like: recurrent.Weights) -> recurrent.Weights:
    cuts = np.cumsum([x.size for x in like.values()])
    return {name: part.reshape(like[name].shape) for name, part in zip(like, np.split(flat, cuts[:-1]))}


def trained(docs: DataFrame, vocabulary, weights: recurrent.Weights, tasks: int, text: str = "text") -> recurrent.Weights:
    """The average of the weights that ``tasks`` tasks reach, each on its own part of ``docs``; without
    documents, ``weights``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for _, words in split_texts(batches):
            tokens = known.tokens[known.places(words.flatten())].astype(np.int16)
            ends = np.cumsum(words.value_lengths(), dtype=np.int64)
            yield pa.record_batch({"tokens": pa.array([t.tobytes() for t in np.split(tokens, ends[:-1])], pa.binary())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (np.frombuffer(value.as_py(), np.int16).astype(np.int64) for batch in batches for value in batch[0])
        flat = _flat(recurrent.train(weights, tokens, END, width=LANES))
        blocks = [flat[i:i + BLOCK].tobytes() for i in range(0, len(flat), BLOCK)]
        yield pa.record_batch({"block": list(range(len(blocks))), "weights": blocks})

    def mean(found: pd.DataFrame) -> pd.DataFrame:
        total = np.mean([np.frombuffer(b, np.float32) for b in found["weights"]], axis=0, dtype=np.float64)
        return pd.DataFrame({"block": found["block"][:1], "weights": [total.astype(np.float32).tobytes()]})

    schema = "block long, weights binary"
    encoded = docs.select(F.col(text).alias("text")).mapInArrow(encode, "tokens binary").repartition(tasks)
    blocks = encoded.mapInArrow(learn, schema).groupBy("block").applyInPandas(mean, schema)
    found = sorted(blocks.collect())  # the weights of one network
    flat = np.frombuffer(b"".join(bytes(row["weights"]) for row in found), np.float32)
    return _shaped(flat, weights) if found else weights


def text_likelihoods(docs: DataFrame, learn: Column, text: str = "text", key: str = "doc_id",
                     rounds: int = 2) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_tokens`` (words and the end), ``n_known`` (of these, in the
    corpus), ``train_tokens`` (all tokens learned from), ``base_score`` (log10 probability by counts
    plus one alone) and ``score`` (log10 probability by the model).

    Rows where ``learn`` is true are counted and train the network, a part of them in each of the
    ``rounds``.  A null or empty text has only its end.  Rows and keys may repeat or be null.  With nothing to learn from,
    all words are unknown."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    corpus = rows.where("learn")
    counts = written(word_counts(corpus), "word-counts")
    ends, total, distinct = counts.agg(F.coalesce(F.sum(F.when(F.length("word") == 0, F.col("n"))), F.lit(0)),
                                       F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    in_texts = counts.where(F.length("word") > 0)
    level = F.floor(8 * F.log2("n"))
    sizes = sorted(in_texts.groupBy(level).count().collect(), reverse=True)
    least = min((at for (at, _), held in zip(sizes, accumulate(n for _, n in sizes)) if held <= COMMON), default=64 * 8)
    common = sorted(((bytes(w), n) for w, n in in_texts.where(level >= least).collect()), key=lambda x: (-x[1], x[0]))
    class_of = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(ENDINGS)).cast("int")
    totals = np.ones(ENDINGS)  # of count plus one, and one for unknown words
    for group, n in in_texts.groupBy(class_of).agg(F.sum(F.col("n") + 1)).collect():
        totals[group] += n
    own = common[:OWN]
    np.subtract.at(totals, endings(pa.array([word for word, _ in own], pa.binary())), [n + 1 for _, n in own])

    vocabulary = spark.sparkContext.broadcast(Vocabulary(common, totals))
    outputs = np.zeros(END + 1)
    outputs[:len(own)] = [n for _, n in own]
    outputs[OWN:] = [*totals, ends + 1]
    weights = recurrent.start_weights(outputs, WORD_CLASSES, MEMBERS, HIDDEN)
    tasks = min(math.ceil(total / rounds / TOKENS_PER_TASK) or 1,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    turn = F.pmod(F.xxhash64("key", "text"), F.lit(rounds))
    for i in range(rounds):
        weights = trained(corpus.where(turn == i), vocabulary, weights, tasks)
    network = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first, about, done = vocabulary.value, TaskContext.get().partitionId() << 33, {}, []

        def encoded() -> Iterator[np.ndarray]:
            doc = 0
            for part, words in split_texts(batches):
                found = words.flatten()
                places = known.places(found)
                tokens, is_rare = known.tokens[places], places > known.size
                rare = found.filter(pa.array(is_rare)).to_numpy(zero_copy_only=False)
                edges = np.concatenate([[0], np.cumsum(words.value_lengths(), dtype=np.int64)])
                rare_edges = np.concatenate([[0], np.cumsum(is_rare)])[edges]
                sums = [np.add.reduceat(x[places], edges[:-1]).tolist() for x in (known.log_counts, known.log_shares)]
                for name, log_counts, log_share, (i, j), (k, m) in zip(
                        part["key"], *sums, pairwise(edges.tolist()), pairwise(rare_edges.tolist())):
                    about[doc] = (first + doc, name, j - i, j - i - 1 - (m - k), log_counts, log_share, rare[k:m])
                    yield tokens[i:j]
                    doc += 1

        def rows_done() -> pa.RecordBatch:
            columns = [pa.array(column, f.type) for column, f in zip(zip(*done), schema)]
            done.clear()
            return pa.record_batch(columns, schema)

        for doc, log in recurrent.log_likelihoods(network.value, encoded(), END):
            *counted, log_share, rare = about.pop(doc)
            done.append((*counted, log_share + log / math.log(10), rare))
            if len(done) == ROWS_AT_ONCE:
                yield rows_done()
        if done:
            yield rows_done()

    columns = SCORED.format(key=rows.schema["key"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(columns))
    scored = written(rows.select("key", "text").mapInArrow(score, columns), "scored-texts")
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(in_texts.where(level < least), "word", "left")
    rare = looked_up.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_counts"),
                                        F.count("n").alias("rare_known"))
    rare_counts = F.coalesce("rare_counts", F.lit(0.0))
    counted = F.col("log_counts") + rare_counts + math.log10(ends + 1)
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("log_share") + rare_counts).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from those whose id's checksum is not 2 modulo 7."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_likelihoods(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
