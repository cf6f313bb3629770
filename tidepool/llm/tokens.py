"""Token-id files for training: Arrow files of equal-length sequences.

The documents, in key order, become one stream of token ids with an end id after
each.  Every shard of that order is one Arrow IPC file, cut into sequences of equal
length; only a shard's last sequence is padded.  A row holds a sequence as a
fixed-size list of ids, a mask (true where an id is real), and the documents that
begin in it.  The ids are not compressed, so a memory-mapped file gives any sequence
by its number without copying or decoding.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.session import work_root, written

SEQUENCE = 2048
BATCH = 256  # sequences in a record batch; every batch of a file but the last is full
CACHED_WORDS = 1 << 20
END_ID = 1
PUNCTUATION = "!#$%&()*+,-./:;=?@[]^_{|}~"  # no quote, which begins tokens such as 's


class WordIds(dict):
    """Token ids of words as bytes, each word encoded once and kept up to a fixed number.

    For tokenizers that drop white space, where no token spans two words.  Where the
    tokenizer also lower-cases and parts letters from punctuation, "Word." is looked
    up as "word" and "."."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.dtype = np.dtype(np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        ids = [tokenizer.encode(x, add_special_tokens=False).ids for x in ("A.", "a", ".")]
        self.splits = ids[0] == ids[1] + ids[2]

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(PUNCTUATION)
        low = core.lower()
        plain = core.isascii() or "Σ" not in core and is_normalized("NFC", core) and is_normalized("NFC", low)
        if self.splits and plain and low != word and low.isalpha():
            ids = self[low] + self[word[len(core):]]
        else:
            ids = array(self.dtype.char, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; null counts as empty."""
        words = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), self.dtype)


@functools.cache
def word_ids(tokenizer_path: str) -> WordIds:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return WordIds(Tokenizer.from_file(tokenizer_path))


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _batch(ids: np.ndarray, begun: list[tuple[object, int]], key_type: pa.DataType, length: int) -> pa.RecordBatch:
    """Sequences of ``length`` from consecutive ids; ``begun`` has keys and places of the documents."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[:len(ids)] = ids
    places = np.array([at for _, at in begun], np.int64)
    documents = pa.StructArray.from_arrays(
        [pa.array([key for key, _ in begun], key_type), pa.array((places % length).astype(np.int32))], ["key", "at"])
    first = np.searchsorted(places, np.arange(rows + 1) * length).astype(np.int32)
    return pa.record_batch({
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length),
        "documents": pa.ListArray.from_arrays(pa.array(first), documents)})


def write_sequences(uri: str, documents: Iterator[tuple[object, np.ndarray]], key_type: pa.DataType,
                    dtype: np.dtype, length: int = SEQUENCE) -> int:
    """Write the ids of ``documents`` (key, ids), none of them empty, to one file; returns their number."""
    store, path = _located(uri)
    store.create_dir(os.path.dirname(path))
    full, waiting, begun, n, total = BATCH * length, [], [], 0, 0
    with store.open_output_stream(path) as sink:
        schema = _batch(np.empty(0, dtype), [], key_type, length).schema
        with pa.ipc.new_file(sink, schema) as writer:
            for key, ids in documents:
                begun.append((key, n))
                waiting.append(ids)
                n += len(ids)
                total += len(ids)
                while n >= full:
                    ids = np.concatenate(waiting)
                    writer.write(_batch(ids[:full], [x for x in begun if x[1] < full], key_type, length))
                    begun = [(k, at - full) for k, at in begun if at >= full]
                    waiting, n = [ids[full:]], n - full
            if n:
                writer.write(_batch(np.concatenate(waiting), begun, key_type, length))
    return total


def open_sequences(uri: str) -> pa.ipc.RecordBatchFileReader:
    """A reader of one file, memory-mapped where the file is on a local or mounted disk."""
    store, path = _located(uri)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def read_sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence; the ids are a view of the file."""
    row, batch = number % BATCH, file.get_batch(number // BATCH)
    return (batch["ids"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False))


def read_documents(file: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[object, int, np.ndarray]]:
    """Key, place in the file's stream and ids of each document of a file."""
    key, parts, place, begin = None, [], 0, 0
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        ids = batch["ids"].flatten().to_numpy()[:batch["mask"].flatten().true_count]
        length = batch["ids"].type.list_size
        begun = batch["documents"]
        rows = np.repeat(np.arange(len(begun)), np.diff(begun.offsets.to_numpy()))
        starts = rows * length + begun.flatten().field("at").to_numpy()
        last = 0
        for new, start in zip(begun.flatten().field("key").to_pylist(), starts.tolist()):
            if number or start:
                yield key, begin, np.concatenate([*parts, ids[last:start]])
            key, parts, last, begin = new, [], start, place + start
        parts.append(ids[last:])
        place += len(ids)
    if parts:
        yield key, begin, np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, text: str = "text",
                      key: str = "doc_id", shards: int | None = None, length: int = SEQUENCE) -> DataFrame:
    """Write ``docs`` in ascending order of ``key`` below ``folder``, which all machines reach.

    Returns one row per file: ``shard``, ``path``, ``n_tokens`` and ``start``, the tokens
    of all earlier files.  A null key sorts first; rows of equal keys are ordered by a hash
    of their text.  A null text is empty and has only its end id.  A file's name holds the
    task attempt that wrote it, so a repeated task never touches a finished file."""
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "hash"]
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    placed = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order).select("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_ids(tokenizer_path), TaskContext.get()
        end = np.array([end_id], encoder.dtype)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return

        def documents() -> Iterator[tuple[object, np.ndarray]]:
            for batch in (b for part in ([first], batches) for b in part):
                for name, value in zip(batch["key"], batch["text"]):
                    yield name.as_py(), np.concatenate([encoder.encode(value.as_py()), end])

        path = f"{folder}/tokens-{task.partitionId():05d}-{task.taskAttemptId()}.arrow"
        n = write_sequences(path, documents(), first["key"].type, encoder.dtype, length)
        yield pa.record_batch({"shard": [task.partitionId()], "path": [path], "n_tokens": [n]})

    files = written(placed.mapInArrow(write, "shard long, path string, n_tokens long"), "token-files")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def token_index(files: DataFrame, key_type: str = "long") -> DataFrame:
    """Read token files back: per document its ``key``, ``start`` in the whole stream,
    ``n_tokens`` with the end id, and ``ids_crc32`` of its ids as unsigned 32-bit numbers."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                yield pd.DataFrame(
                    [(key, start + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                     for key, at, ids in read_documents(open_sequences(path))],
                    columns=["key", "start", "n_tokens", "ids_crc32"]).astype({"key": object})

    # with a number, Spark does not merge these few small rows into one task
    return files.select("path", "start").repartitionByRange(files.count() or 1, "path").mapInPandas(
        read, f"key {key_type}, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files and return the index read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, work_root(docs.sparkSession, "token-files"), tokenizer)
    return token_index(files, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files of the whole table."""
    return tokenized(spark.read.parquet(f"{tables_dir}/documents.parquet"))
