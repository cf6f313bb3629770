"""Whitening, language model scores and collocations against brute-force versions, on made-up rows."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.llm import collocations, likelihood, recurrent, whitening
from tidepool.session import checkpoint_dir

rng = np.random.default_rng(3)


# -- whitening ----------------------------------------------------------------
@pytest.mark.parametrize("matrix", [
    np.cov(rng.standard_normal((7, 300)) * np.linspace(0.1, 9, 7)[:, None]), np.cov(rng.standard_normal((150, 400))),
    np.diag([5.0, 5, 5, 2, 2, 1, 0, 0]), np.eye(90), np.zeros((3, 3)), np.array([[4.0]])])
def test_eigenpairs_match_a_dense_solver(matrix):
    values, vectors = whitening.eigenpairs(matrix, 80)
    expected = np.linalg.eigvalsh(matrix)[::-1][:80]
    assert len(values) >= (expected > 1e-12).sum()
    assert np.allclose(values, expected[:len(values)], atol=1e-12 * max(expected[0], 1))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11) and np.allclose(vectors.T @ vectors, np.eye(len(values)))


def test_inertia_counts_eigenvalues():
    matrix = np.cov(rng.standard_normal((20, 50)))
    expected = np.linalg.eigvalsh(matrix)
    assert [whitening.count_above(matrix, b) for b in (-1, 0.5, 1, 2, 9)] == [(expected > b).sum() for b in (-1, 0.5, 1, 2, 9)]


def test_whitened_vectors_have_identity_covariance(spark):
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 50).tolist()
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0] * 5]
    given = spark.createDataFrame(list(enumerate(vectors + vectors[:9] + bad)), "id INT, v ARRAY<DOUBLE>").repartition(5)
    rows = whitening.usable_vectors(given, "v")
    fitted = whitening.fit_whitening(rows, "v", 4)
    found = np.array([r[0] for r in rows.select(fitted.whitened(F.col("v"))).collect()])
    assert fitted.n == len(found) == 309 and np.allclose(np.cov(found.T, bias=True), np.eye(4), atol=1e-10)
    for same in (rows.limit(0), rows.where("id = 1")):  # no vectors, and no variance
        assert len(whitening.fit_whitening(same, "v", 4).values) == 0


# -- language model -----------------------------------------------------------
def test_gradients_match_differences():
    w = {k: x.astype(np.float64) for k, x in recurrent.start_weights(np.arange(1.0, 10), 2, 3, 4).items()}
    w = {k: x + rng.normal(0, 0.3, x.shape) for k, x in w.items()}
    docs = [np.array([1, 7, 3, 8]), np.array([5, 0, 2, 2, 6, 8]), np.array([8])]
    read, target, owner, keep, used = next(recurrent.windows(docs, 8, 2, 12))
    state = np.zeros((len(used), 4))

    def loss(weights):
        return -sum(x for _, x in recurrent.log_likelihoods(weights, docs, 8, 2, 12))

    grads, _ = recurrent.gradients(w, read, target, owner >= 0, keep, state)
    for name, x in w.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), x.shape)
        up, down = ({**w, name: x.copy()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        assert math.isclose((loss(up) - loss(down)) / 2e-2, grads[name][at], rel_tol=0.02), name


def test_state_is_carried_across_windows_and_lanes():
    w = recurrent.start_weights(np.arange(1.0, 10), 2, 3, 4)
    w["class"] += rng.normal(0, 1, w["class"].shape).astype(np.float32)
    docs = [np.append(rng.integers(0, 8, n), 8) for n in (0, 1, 5, 40, 3, 0, 17)]
    whole = dict(recurrent.log_likelihoods(w, docs, 8, 1, 1000))
    cut = dict(recurrent.log_likelihoods(w, docs, 8, 3, 4))
    assert whole.keys() == cut.keys() and all(math.isclose(whole[d], cut[d], rel_tol=1e-4) for d in whole)


def test_one_long_document_does_not_take_a_window_for_every_few_words():
    docs = [np.append(rng.integers(0, 8, n), 8) for n in (3, 5000, *[6] * 40)]
    found = list(recurrent.windows(docs, 8, 16, 10))
    assert len(found) < 50 and max(target.size for _, target, *_ in found) <= 16 * 10
    read = {i: [] for i in range(len(docs))}
    for _, target, owner, *_ in found:
        for lane, numbers in zip(target.T, owner.T):
            for token, doc in zip(lane.tolist(), numbers.tolist()):
                if doc >= 0:
                    read[doc].append(token)
    assert all(read[i] == doc.tolist() for i, doc in enumerate(docs))


def tongues(n):
    """Made-up texts in one of two invented languages that share no words."""
    draw = random.Random(5)
    texts = [" ".join(f"{tongue}{min(int(draw.expovariate(0.2)), 60)}" for _ in range(30))
             for tongue in draw.choices(["ka", "lo"], k=n)]
    return [None, "", " \t\n", "UNSEEN", *texts, texts[0]]


def test_likelihoods_beat_word_counts_on_held_out_texts(spark):
    texts = tongues(6000)
    docs = spark.createDataFrame([(i if i != 5 else None, t, 0) for i, t in enumerate(texts)], "doc_id INT, text STRING, n INT")
    rows = likelihood.text_likelihoods(docs, F.col("doc_id") % 5 > 0).collect()
    seen = Counter(w for i, t in enumerate(texts) if i % 5 and i != 5 for w in [*(t or "").lower().split(), None])
    total = sum(seen.values())
    assert len(rows) == len(texts)
    for row in rows:
        if row.doc_id is not None:
            tokens = [*(texts[row.doc_id] or "").lower().split(), None]
            base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in seen for t in tokens), total)
            assert math.isclose(row.base_score, base, rel_tol=1e-9)
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 5 == 0 and r.n_tokens > 9]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 30 * len(held) * 0.1


def test_texts_are_split_and_looked_up_in_bulk(monkeypatch):
    monkeypatch.setattr(likelihood, "BYTES_AT_ONCE", 64)
    texts = [None, "", " \t\n", " A b\x0b\x0cÄ\r\nb ", "b\x1cc\u00a0d  Éa", "zz", *["x y z"] * 9]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = list(likelihood.split_texts(iter([batch])))
    found = [words for _, part in parts for words in part.to_pylist()]
    assert len(parts) > 1 and found == [[*(t or "").encode().lower().split(), b""] for t in texts]
    known = likelihood.Vocabulary([(b"b", 3), (b"x", 2)], np.ones(likelihood.ENDINGS))
    words = [b"x", b"", b"wxyz", b"b", b"q"]
    assert known.places(pa.array(words, pa.binary())).tolist() == [
        1, 2, 3 + zlib.crc32(b"yz") % likelihood.ENDINGS, 0, 3 + zlib.crc32(b"q") % likelihood.ENDINGS]


def test_every_text_to_learn_from_trains_the_network_once(spark, monkeypatch):
    used = []
    monkeypatch.setattr(likelihood, "trained", lambda docs, vocabulary, weights, tasks: used.extend(docs.collect()) or weights)
    docs = spark.createDataFrame([(i, f"w{i} x") for i in range(40)] + [(None, None), (7, None)], "doc_id INT, text STRING")
    likelihood.text_likelihoods(docs, F.coalesce(F.col("doc_id"), F.lit(1)) % 4 > 0)
    assert Counter(row.text for row in used) == Counter([f"w{i} x" for i in range(40) if i % 4] + [None, None])


def test_rare_words_are_looked_up_and_classes_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON", 3)
    docs = spark.createDataFrame([(1, "a b c d e e f"), (2, "a b c a"), (3, "f zz")], "doc_id INT, text STRING")
    few = {r.doc_id: r for r in likelihood.text_likelihoods(docs, F.col("doc_id") < 3).collect()}
    monkeypatch.undo()
    for row in likelihood.text_likelihoods(docs, F.col("doc_id") < 3).collect():
        assert few[row.doc_id].n_known == row.n_known and math.isclose(few[row.doc_id].base_score, row.base_score)
    assert few[3].n_known == 2  # f and the end
    assert likelihood.text_likelihoods(docs, F.lit(False)).where("n_known = 0 and score < 0").count() == 3
    assert likelihood.text_likelihoods(docs.limit(0), F.lit(True)).count() == 0


# -- collocations -------------------------------------------------------------
def brute_collocations(rows, min_count):
    total, seen = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(found)
            seen.update((lang or "und", tuple(found[i:i + k])) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    often = {key: a for key, a in seen.items() if len(key[1]) > 1 and a >= min_count}
    result = set()
    for (lang, phrase), a in often.items():
        if any(o == lang and len(p) == 3 > len(phrase) and phrase in (p[:2], p[1:]) and 2 * b >= a for (o, p), b in often.items()):
            continue
        score, k = min((10**6 * a * a // (seen[lang, phrase[:k]] * seen[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        result.add((lang, " ".join(phrase), a, seen[lang, phrase[:k]], seen[lang, phrase[k:]], total[lang], score))
    return result


@pytest.mark.parametrize("most", [(1 << 20, 1 << 22), (7, 5)])
def test_collocations_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(collocations, "MOST_WORDS", most[0])
    monkeypatch.setattr(collocations, "MOST_PHRASES", most[1])
    draw = random.Random(2)
    rows = [(" ".join(draw.choices(["the", "Old", "sea", "été", "汉字,", "a.", "of\n", "x\ty"], [5, 3, 3, 1, 1, 1, 1, 1], k=40)),
             draw.choice(["en", "fr", None])) for _ in range(60)]
    rows += [(None, "en"), ("", None), (" ,. ", "de"), ("word", "de"), ("la la " * 3000, "fr"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text STRING, lang STRING").withColumn("n", F.lit(0)).repartition(4)
    found = collocations.collocations(docs)
    assert {tuple(r) for r in found.collect()} == brute_collocations(rows, 10)
    if most[0] > 7:
        in_lang = Counter(row[0] for row in brute_collocations(rows, 10))
        top = collocations.top_collocations(docs, 2).collect()
        assert Counter(row.lang for row in top) == {lang: min(n, 2) for lang, n in in_lang.items()}
        assert collocations.top_collocations(docs.limit(0)).count() == 0


def test_turns_leave_one_copy_of_the_marks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_WORDS", 5)
    monkeypatch.setattr(collocations, "MOST_PHRASES", 3)
    monkeypatch.setattr(collocations, "TRIES_AT_ONCE", 2)
    folder = f"{checkpoint_dir(spark)}/tidepool-work"
    earlier = set(fs.subfolders(spark, folder))
    rows = [("a b c d e f g h i j k l m " * 12, "en")]
    found = {tuple(r) for r in collocations.collocations(spark.createDataFrame(rows, "text STRING, lang STRING")).collect()}
    assert found == brute_collocations(rows, 10)
    left = Counter(name.rsplit("-", 1)[0] for name in set(fs.subfolders(spark, folder)) - earlier)
    assert (left["word-marks"], left["phrase-marks"]) == (1, 1)


def test_trie_finds_its_pairs_only():
    pairs = np.unique(np.minimum(rng.zipf(1.2, (20000, 2)), 90000), axis=0)
    numbers = rng.choice(np.append(pairs.ravel(), 0), 5000).astype(np.int32)
    known = {tuple(p): i for i, p in enumerate(pairs.tolist(), 1)}
    expected = [known.get(p, 0) for p in zip(numbers.tolist(), numbers[1:].tolist())] + [0]
    assert collocations.Trie(pairs).marks(numbers).tolist() == expected and any(expected)
