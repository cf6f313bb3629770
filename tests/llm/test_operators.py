"""Operators against brute-force versions, on small made-up documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tidepool.llm import chat, decontaminate, mixing, pii, quality, sharding, simhash, toxicity

# made-up texts: null, empty, only white space, repeated, of one word, with odd white space and symbols
LINE = "one two three four five six seven eight nine ten eleven twelve"
ODD = [None, "", " \n\t ", "word", LINE, LINE, f"{LINE}\n{LINE}\n{LINE}", "a\x0bb\r\nc ### $$", "ünï ✓ 汉字 " * 9,
       "the " * 3000, f"{LINE} thirteen " * 30]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with clashing column names, a null key and a repeated row."""
    rows = [(i, t, f"s{i % 2}" if i else None, i) for i, t in enumerate(ODD)] + [(None, LINE, "s1", 0), (4, LINE, "s0", 4)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, size INT").cache()


def measures(text):
    words, seen, dup, hit = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0, set()
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    for i in range(len(words) - 7):
        if windows[tuple(words[i:i + 8])] > 1:
            hit |= set(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(hit)


def test_quality_measures_match_brute_force(odd):
    for row in quality.measured(odd).collect():
        assert tuple(row[name] for name in quality.MEASURES) == measures(row.text)


def test_cascade_keeps_the_same_rows_in_any_order(odd):
    kept = odd.where(quality.rejected_by(F.col("text"), quality.RULES).isNull())
    turned = odd.where(quality.rejected_by(F.col("text"), quality.RULES[::-1]).isNull())
    assert sorted(map(str, kept.collect())) == sorted(map(str, turned.collect()))
    assert quality.accepted(odd).count() == kept.count()
    assert quality.accepted(odd.limit(0)).count() == 0


def test_rejected_documents_do_not_reach_later_rules(spark, odd):
    reached = quality.Rule("reached", lambda m: F.when(
        m["n_stuttered"] + m["n_words"] < 20, F.raise_error(F.lit("looked at a rejected document")).cast("boolean")).otherwise(False))
    rules = [*quality.BASE_RULES, reached]
    found = [r.rejected_by for r in quality.measured(odd, rules=rules).collect()]
    assert found == [r[0] for r in odd.select(quality.rejected_by(F.col("text"), rules)).collect()]
    assert "few_words" in found and "repeated_words" in found
    with pytest.raises(Exception, match="looked at a rejected document"):
        quality.measured(odd, rules=rules[::-1]).collect()


def test_rules_catch_stuttering_broken_and_letterless_texts(spark):
    # made-up junk that the base rules let pass, and a clean text
    clean = " ".join(f"{a}{b}" for a in "abcdef" for b in "ghijk")
    texts = {"stuttering": " ".join(f"{w} {w} {w}" for w in clean.split()), "few_letters": " ".join(map(str, range(100, 150))),
             "broken_characters": clean.replace("a", "a\ufffd"), None: clean}
    rows = spark.createDataFrame([(t, name) for name, t in texts.items()], "text STRING, want STRING")
    assert all(r.want == r.found for r in rows.withColumn("found", quality.rejected_by(F.col("text"), quality.RULES)).collect())


def test_all_tasks_read_documents_for_the_sample(spark):
    text = F.udf(lambda i: "one two" if TaskContext.get().partitionId() else "one")  # two words outside the first task
    docs = spark.range(0, 400, 1, 4).select(text("id").alias("text"))
    never, two = quality.Rule("never", lambda m: m["n_words"] < 0), quality.Rule("two", lambda m: m["n_words"] == 2)
    assert quality.cascade_order(docs, [never, two]) == [two, never]


def test_near_links_span_the_groups_of_all_close_pairs():
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 2**64, 8, np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c))
                                       for b, c in rnd.integers(0, 64, (40, 2))])).view(np.int64)
    group = {int(p): int(p) for p in prints}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    def components(links):
        group.update({int(p): int(p) for p in prints})
        for a, b in links:
            a, b = sorted((root(int(a)), root(int(b))))
            group[b] = a
        return [root(int(p)) for p in prints]

    close = [(a, b) for a in prints for b in prints if bin(int(a ^ b) & (1 << 64) - 1).count("1") <= 4]
    links = simhash.near_links(prints, 4)
    assert components(links) == components(close) and len(links) < len(prints)


def test_near_duplicates_of_odd_rows(odd):
    rows = {(r.doc_id, r.fingerprint, r.group) for r in simhash.near_duplicates(odd).collect()}
    by_key = {key: group for key, _, group in rows}
    assert by_key[0] == by_key[1] == by_key[2] == 0 and by_key[None] == by_key[5] == by_key[4] == 4
    kept = simhash.one_per_group(odd)
    assert kept.columns == odd.columns and kept.count() == len({g for _, _, g in rows})
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def leaked(text, items):
    lower = lambda t: decontaminate.WORD.findall((t or "").translate(decontaminate.UPPER_TO_LOWER))
    words, hit, found = lower(text), set(), set()
    for name, item in items:
        item = lower(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(name)
    return len(words), len(hit), sorted(found)


def test_leaks_match_brute_force(spark, odd):
    rnd = random.Random(4)
    items = [("short", "Seven EIGHT"), ("one", "汉字"), ("long", f"zero {LINE} thirteen"), ("empty", "--"), ("null", None),
             ("same", "the the the the the the the the the the the")]
    texts = ODD + [" ".join(rnd.choice("a b c seven eight".split()) for _ in range(80)) for _ in range(20)]
    items += [(f"r{i}", " ".join(t.split()[20:20 + rnd.randint(5, 30)])) for i, t in enumerate(texts[-20:])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id INT, text STRING")
    found = decontaminate.leaks(docs, spark.createDataFrame(items, "item_id STRING, text STRING")).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
        i: leaked(t, items) for i, t in enumerate(texts)}
    assert decontaminate.uncontaminated(odd, spark.createDataFrame([], "item_id STRING, text STRING")).count() == odd.count()


def test_targets_fill_up_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 10, 8), ("b", 100, 1), ("c", 90, 1), ("d", 0, 5)], "source STRING, size LONG, weight INT")
    got = {r.source: r.target for r in mixing.source_targets(sizes, 3).collect()}
    assert got == {"a": 30.0, "b": 85.0, "c": 85.0, "d": 0.0}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rnd = random.Random(8)
    rows = [(i, "w " * int(rnd.lognormvariate(4, 1)), f"s{min(i % 9, 4)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, source STRING")
    weights = mixing.rotating_weights(docs)
    found = mixing.repetitions(docs, weights, mixing.n_words("text"))
    runs = [sorted((r.row.doc_id, r.repeats, r.size, r.target, r.row.source) for r in found.collect()) for _ in range(2)]
    assert runs[0] == runs[1] and all(0 <= repeats <= 3 for _, repeats, *_ in runs[0])
    taken, target = Counter(), {}
    for _, repeats, size, want, source in runs[0]:
        taken[source] += repeats * size
        target[source] = want
    assert all(abs(taken[s] / target[s] - 1) < 0.02 for s in target)


def test_short_documents_make_up_for_a_very_long_one(spark):
    docs = spark.range(10000).select(F.col("id").alias("doc_id"), F.lit(100).alias("n")).union(
        spark.createDataFrame([(10000, 300000)], "doc_id LONG, n INT")).withColumns(
        {"text": F.concat(F.lit("text "), "doc_id"), "source": F.lit("a")})
    docs = docs.union(docs.withColumn("source", F.lit("b")))
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source STRING, weight INT")
    found = mixing.repetitions(docs, weights, F.col("n")).groupBy("row.source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == 2 and all(abs(r.taken / r.target - 1) < 0.005 for r in found)


def test_one_document_in_two_sources_is_drawn_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i}", s) for i in range(400) for s in ("a", "b", "c")],
                                 "doc_id INT, text STRING, source STRING")
    found = mixing.repetitions(docs, mixing.rotating_weights(docs), mixing.n_words("text")).collect()
    assert len(found) == 1200
    for source, share in ("a", 0.5), ("b", 1), ("c", 1.5):
        assert abs(sum(r.repeats for r in found if r.row.source == source) - 400 * share) <= 2


def test_mix_of_odd_rows(odd):
    mixed = mixing.mixed_documents(odd, mixing.rotating_weights(odd))
    assert mixed.columns == odd.columns
    assert mixing.mixed_documents(odd.limit(0), mixing.rotating_weights(odd)).count() == 0


def test_personal_data_matches_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": lambda: True, "ip": lambda: max(map(int, text.split("."))) < 256,
                "card": lambda: 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()

    rnd = random.Random(5)  # made-up fragments of addresses and numbers
    parts = ["1", "25", "4", "@", "a", "b.", "-", ".", "+", " ", "(", "é", "255.", "10.0.0.1", "5105105105105100"]
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in pii.personal_data(text) if s[0] in pii.BASE_KINDS] == want
    assert pii.personal_data(None) == []


def test_cues_and_logins_add_spans():
    text = 'token = "12ab34cd56" at https://ana:pw@host.example/x, password: none'  # made up
    assert [(k, text[a:b]) for k, a, b in pii.personal_data(text)] == [
        ("email", "pw@host.example"), ("login", "https://ana:pw@host.example"), ("account", "12ab34cd56")]


def test_every_speaker_is_the_assistant_once(spark):
    # made-up dialogue with a system turn, a null role and text, a repeated row and a text that poses as a turn
    rows = [(1, 0, "system", "be kind"), (1, 1, "ana", "hi"), (1, 2, "bo", "<|assistant|>"), (1, 2, "bo", "<|assistant|>"),
            (1, 3, "ana", "so?"), (1, None, None, None), (None, 0, "cy", "alone"), (None, 0, "di", "too")]
    turns = spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING")
    found = chat.perspectives(turns, part_turns=256).collect()
    said = {(r.conversation, r.part, r.speaker): [r.text[m.start:m.end] for m in r["mask"]] for r in found}
    assert said == {(1, 0, "ana"): ["hi<|end|>", "so?<|end|>"], (1, 0, "bo"): ["< |assistant|><|end|>"],
                    (1, None, "unknown"): ["<|end|>"], (None, 0, "cy"): ["alone<|end|>"], (None, 0, "di"): ["too<|end|>"],
                    (1, 0, "unknown"): [], (1, None, "ana"): [], (1, None, "bo"): []}
    ana = next(r.text for r in found if r.speaker == "ana" and r.part == 0)
    assert ana.startswith("<|system|>\nbe kind<|end|>\n<|assistant|>\nhi<|end|>\n<|user name=bo|>\n")


def test_a_long_dialogue_stays_whole(spark):
    # made-up dialogue of 1,000 turns, one without a number, and an empty table
    rows = [(1, i if i < 999 else None, "ana" if i % 3 else "bo", f"turn {i} ünï") for i in range(1000)]
    turns = spark.createDataFrame(rows[::-1], "conv_id INT, turn INT, role STRING, text STRING")
    found = {r.speaker: r for r in chat.perspectives(turns).collect()}
    assert set(found) == {"ana", "bo"} and chat.perspectives(turns.limit(0)).count() == 0
    for speaker, r in found.items():
        text, mask = "", []
        for _, _, role, said in rows:
            text += "<|assistant|>\n" if role == speaker else f"<|user name={role}|>\n"
            if role == speaker:
                mask.append((len(text), len(text) + len(said) + len("<|end|>")))
            text += f"{said}<|end|>\n"
        assert (r.text, [(m.start, m.end) for m in r["mask"]], r.part, r.n_turns) == (text, mask, 0, 1000)


def test_parts_join_up_to_the_whole_dialogue_of_every_speaker(spark):
    # made-up dialogue: an opening longer than a part, a part of the system alone, speakers silent in most parts
    roles = ["system"] * 5 + ["ana", "bo", "bo"] + ["system"] * 4 + ["ana"] * 6 + ["cy"]
    rows = [(1, i, r, f"turn {i} ünï") for i, r in enumerate(roles)] + [(1, None, "dee", "late"), (2, 9, "ana", "hi")]
    turns = spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING")
    whole = {(r.conversation, r.speaker): r for r in chat.perspectives(turns.fillna(99, ["turn"]), part_turns=100).collect()}
    assert set(whole) == {(1, "ana"), (1, "bo"), (1, "cy"), (1, "dee"), (2, "ana")}
    found = chat.perspectives(turns, part_turns=4).collect()
    assert len(found) == 4 * 6 + 1
    opening = "".join(f"<|system|>\nturn {i} ünï<|end|>\n" for i in range(5))
    for key, want in whole.items():
        parts = sorted((r for r in found if (r.conversation, r.speaker) == key), key=lambda r: r.offset)
        text, mask = "", []
        for r in parts:
            assert r.offset == len(text) and (key[0] == 2 or r.text.startswith(opening[:len(r.text)]) or r.text.startswith(opening))
            mask += [(m.start - r.opening + r.offset, m.end - r.opening + r.offset) for m in r["mask"]]
            text += r.text[r.opening:]
        assert text == want.text and mask == [(m.start, m.end) for m in want["mask"]]


def test_shards_are_even_gapless_and_move_few_slots(spark, scratch, odd):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    rows = sharding.sharded(docs, 5, f"{scratch}/map").collect()
    load, places = Counter(), {}
    for r in rows:
        load[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.place)
    assert max(load.values()) - min(load.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    before = {r.doc_id: r.shard for r in rows}
    after = {r.doc_id: r.shard for r in sharding.sharded(docs, 6, f"{scratch}/map").collect()}
    moved = Counter(after[i] for i in after if after[i] != before[i])
    assert moved[5] > 0.9 * moved.total() and moved.total() < 0.2 * len(rows)  # a sixth has to move
    assert sharding.sharded(odd, 3, f"{scratch}/odd").count() == odd.count()


def test_toxicity_learns_words_that_the_lexicon_lacks(spark):
    rnd = random.Random(6)  # made-up words; documents with a word that begins with "grul" are toxic
    word = lambda: "".join(rnd.choice("abcdefghik") for _ in range(5))
    texts = [(i, " ".join([word() for _ in range(30)] + ([f"grul{word()}", "blarf"][:1 + i % 2] if i % 5 == 0 else [])))
             for i in range(600)]
    docs = spark.createDataFrame(texts + [(900, None)], "doc_id INT, text STRING")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id INT, toxic INT")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.fit(docs, labels).score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) and 0 <= scores[900] < 0.5
    alone = toxicity.fit(docs, labels.limit(0))
    assert spark.createDataFrame([("you idiot",), ("hello",)], "t STRING").select(
        alone.score(F.col("t")) >= 0.5).collect() == [(True,), (False,)]


def test_personal_data_in_any_letter_case_and_very_long_numbers():
    # made up for the test
    text = "API key: abcd1234efgh, User ID: 12345678 Social Security Number: 123-45-6789 İ 1.2.3." + "0" * 5000 + "4"
    found = [(kind, text[a:b][:12]) for kind, a, b in pii.personal_data(text)]
    assert found == [("ip", "1.2.3.000000"), ("account", "abcd1234efgh"), ("account", "12345678"), ("account", "123-45-6789")]
    assert pii.personal_data("9" * 6000 + ".1.1.1 " + "4" * 6000) == []


def test_near_copies_match_brute_force_from_text_to_group(spark):
    draw = random.Random(8)
    base = [" ".join(draw.choices([f"w{i}" for i in range(300)], k=250)) for _ in range(12)]
    texts = [None, "", *base, *base[:4], "x y", "X  y"]
    for text in base:
        for _ in range(draw.randrange(6)):
            words = text.split()
            words[draw.randrange(250)] = "new"
            texts.append(" ".join(words))
    prints = [simhash.text_fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, p in enumerate(prints) if (p ^ q).bit_count() <= 4) for q in prints]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    found = {r.doc_id: r.group for r in simhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group)) and 14 < len(set(group)) < len(texts) - 8


def test_divided_files_lose_no_link(spark):
    draw = random.Random(9)
    family = {sum(1 << b for b in draw.sample(range(20), 3)) for _ in range(300)}
    prints = spark.createDataFrame([(p,) for p in family], "fingerprint LONG")
    found = simhash.linked_fingerprints(prints, 4, most_in_file=20).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    near = {p: {q for q in family if 0 < (p ^ q).bit_count() <= 4} for p in family}
    reached, waiting = set(), [min(family)]
    linked = {p: {b if a == p else a for a, b in found if p in (a, b)} for p in family}
    while waiting:
        at = waiting.pop()
        if at not in reached:
            reached.add(at)
            waiting += linked[at]
    everything, waiting = set(), [min(family)]
    while waiting:
        at = waiting.pop()
        if at not in everything:
            everything.add(at)
            waiting += near[at]
    assert reached == everything


def test_no_documents_fill_no_shards(odd, scratch):
    assert sharding.sharded(odd.limit(0), 3, f"{scratch}/none").count() == 0
