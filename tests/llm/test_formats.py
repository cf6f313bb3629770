"""Round trips of the file formats, on small made-up rows."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidepool.llm import tokens, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PAGE = "ü\r\n\r\nWARC/1.1\r\n" * 40000  # long enough for several segments, and posing as records


def test_cached_words_give_the_tokenizers_ids():
    plain, cached = Tokenizer.from_file(TOKENIZER), tokens.word_ids(TOKENIZER)
    for text in ("Hello, WORLD. don't stop", "É É ΑΣ. İstanbul! 汉字 ½\t\nend", "<|endoftext|> a", "", "A." * 300):
        assert cached.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert cached.encode(None).tolist() == []


def test_sequences_give_back_every_document(scratch):
    rnd = np.random.default_rng(1)
    docs = [(i, rnd.integers(0, 60000, n).astype(np.uint16)) for i, n in enumerate([1, 5000, 3, 1, 700, 90000, 2])]
    path = f"{scratch}/t.arrow"
    total = tokens.write_sequences(path, iter(docs), pa.int64(), np.dtype("<u2"), length=64)
    file = tokens.open_sequences(path)
    back, at = list(tokens.read_documents(file)), 0
    for (key, ids), (got_key, start, got) in zip(docs, back, strict=True):
        assert (key, at) == (got_key, start) and (ids == got).all()
        at += len(ids)
    stream = np.concatenate([ids for _, ids in docs])
    ids, mask = tokens.read_sequence(file, 300)
    assert total == len(stream) and mask.all() and (ids == stream[300 * 64:301 * 64]).all()


def test_token_files_of_odd_rows(spark, scratch):
    rows = [(3, "b"), (None, "n"), (1, None), (2, ""), (3, "b"), (3, "a longer text")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    index = tokens.token_index(tokens.write_token_files(docs, scratch, TOKENIZER, shards=3)).orderBy("start").collect()
    assert [r.key for r in index] == [None, 1, 2, 3, 3, 3]
    assert [r.start for r in index] == np.cumsum([0] + [r.n_tokens for r in index])[:-1].tolist()
    assert tokens.token_index(tokens.write_token_files(docs.limit(0), scratch, TOKENIZER)).count() == 0


def test_chunked_framing_round_trip():
    for payload in (b"", b"x", b"ab\r\n0\r\n\r\n" * 3000):
        assert warc.unchunked(warc.chunked(payload, 100)) == payload
    with pytest.raises(ValueError):
        warc.unchunked(warc.chunked(b"x" * 500, 100)[:-50])


def test_archives_give_back_every_page(spark, scratch):
    rows = [(1, "u\r\nv", "small"), (2, None, "small"), (3, "a", PAGE), (4, "b", PAGE), (5, "c", None), (5, "c", None),
            (None, "d", "no key")]
    warc.write_archives(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"), f"{scratch}/w")
    found = {r.source_key: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert {k: (r.type, r.refers_to, r.payload_bytes, r.problem) for k, r in found.items()} == {
        "1": ("response", None, 5, None), "2": ("response", None, 5, None), "4": ("response", None, len(PAGE.encode()), None),
        "3": ("revisit", "4", len(PAGE.encode()), None), "5": ("response", None, 0, None), None: ("response", None, 6, None)}
    assert found["4"].payload == PAGE.encode() and found["3"].digest == hashlib.sha1(PAGE.encode()).hexdigest()


def test_lost_segment_is_reported():
    records = list(warc.page_records("id", "1", None, b"x" * 1000, None, None, "2024-01-01T00:00:00Z", segment=300))
    parts = [{"number": int(f.get("warc-segment-number", 1)), "type": f["warc-type"], "block": block,
              "total": int(f.get("warc-segment-total-length", -1))} for r in records for f, block in warc.parse_records(r + b"\r\n\r\n")]
    assert warc._opened("id", parts)[0] == b"x" * 1000
    assert warc._opened("id", parts[:1] + parts[2:])[2] == warc._opened("id", parts[:-1])[2] == "segments are missing"


def test_no_pages_give_no_records(spark, scratch):
    pages = spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")
    warc.write_archives(pages, f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
