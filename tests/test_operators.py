"""Operators against brute-force versions on small made-up inputs."""

import datetime as dt
import random

import pandas as pd

from tidepool.operators.components import connected_components, star_links
from tidepool.operators.keyed import KeyedTable
from tidepool.operators.ranking import rank_by, running_total
from tidepool.operators.sessions import sessionize
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 1, 1)


def brute_sessions(events, gap=1800):
    out = {}
    by = {}
    for e in events:
        by.setdefault(e["v"], []).append(e)
    for v, evs in by.items():
        evs.sort(key=lambda e: (e["t"], e["id"]))
        n, prev = 0, None
        for e in evs:
            if prev is None or (e["t"] - prev).total_seconds() > gap:
                n += 1
                out[(v, n)] = {"start": e["t"], "end": e["t"], "events": 0, "cust": None, "chan": e["c"]}
            s = out[(v, n)]
            s["end"] = e["t"]
            s["events"] += 1
            if e["cust"] is not None:
                s["cust"] = e["cust"] if s["cust"] is None else min(s["cust"], e["cust"])
            prev = e["t"]
    return {(f"{v}#{n}", s["start"], s["end"], s["events"], s["cust"], s["chan"]) for (v, n), s in out.items()}


def test_sessionize_matches_brute_force_with_exact_gaps_and_a_hot_visitor(spark):
    rnd = random.Random(7)
    events, i = [], 0
    # a hot visitor with events every 1..40 minutes, exact 30-minute gaps included
    t = T0
    for _ in range(400):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 40]), microseconds=rnd.choice([0, 0, 1]))
        events.append({"v": "hot", "t": t, "id": i, "cust": rnd.choice([None, 42]), "c": rnd.choice("ab")})
        i += 1
    for v in range(30):
        t = T0 + dt.timedelta(hours=rnd.randint(0, 48))
        for _ in range(rnd.randint(1, 6)):
            t += dt.timedelta(minutes=rnd.randint(0, 70))
            events.append({"v": f"v{v}", "t": t, "id": i, "cust": rnd.choice([None, v, v + 1]), "c": rnd.choice("xy")})
            i += 1
    # two events at the same instant: the smaller id decides the first channel
    events.append({"v": "tie", "t": T0, "id": 10_001, "cust": None, "c": "late"})
    events.append({"v": "tie", "t": T0, "id": 10_000, "cust": None, "c": "early"})
    df = spark.createDataFrame([(e["v"], e["t"], e["id"], e["cust"], e["c"]) for e in events],
                               "anonymous_id STRING, event_time TIMESTAMP_NTZ, touch_id BIGINT, customer_id BIGINT, channel STRING")
    got = {(r.session_id, r.session_start, r.session_end, r.events, r.customer_id, r.first_channel)
           for r in sessionize(df).collect()}
    assert got == brute_sessions(events)


def test_rank_by_matches_sql_rank(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3, 5, 8, 8])) for i in range(300)]
    df = spark.createDataFrame(rows, "id BIGINT, v BIGINT")
    got = {r.id: r.rk for r in rank_by(df, "v", "rk", ascending=False).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "v"])
    want = dict(zip(pdf["id"], pdf["v"].rank(method="min", ascending=False).astype(int)))
    assert got == want


def test_running_total_is_exclusive_prefix(spark):
    rows = [(k, k % 7) for k in range(1, 500)]
    df = spark.createDataFrame(rows, "k BIGINT, n BIGINT")
    got = {r.k: r.before for r in running_total(df, "k", "n", ranges=5).collect()}
    acc, want = 0, {}
    for k, n in rows:
        want[k] = acc
        acc += n
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    links = [(f"n{rnd.randint(0, 60):02d}", f"k{rnd.randint(0, 40)}") for _ in range(80)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for n, k in links:
        a, b = find(n), find(k)
        if a != b:
            parent[a] = b
    groups = {}
    for n, _ in links:
        groups.setdefault(find(n), set()).add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(links, "node STRING, key STRING")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_keyed_merge_is_idempotent_and_keeps_tombstones(spark, scratch):
    schema = "k STRING, seq BIGINT, v STRING, deleted BOOLEAN"
    table = KeyedTable(spark, f"{scratch}/t", ["k"], [F.col("seq").desc()], deleted="deleted")
    table.merge(spark.createDataFrame([("a", 1, "x", False), ("b", 1, "y", False), ("b", 2, None, True)], schema))
    table.merge(spark.createDataFrame([("b", 1, "y", False), ("a", 3, "z", False)], schema))
    table.merge(spark.createDataFrame([("b", 1, "y", False), ("a", 3, "z", False)], schema))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 3, "z")]
    assert table.read(include_deleted=True).count() == 2


def test_keyed_table_survives_empty_and_killed_merges_and_folds(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/my table", ["k"], [F.col("seq").desc()], part=F.col("k") % 3, fold_after=4)
    rows = spark.createDataFrame([(i, 1) for i in range(9)], "k INT, seq INT")
    table.merge(rows.limit(0))
    assert table.read().count() == 0
    # what a killed merge leaves: files without a marker
    rows.withColumn("seq", F.lit(99)).write.parquet(f"{scratch}/my table/_version=2")
    table.merge(rows)
    for seq in range(2, 9):
        stored = table.merge(spark.createDataFrame([(4, seq), (4, 0)], "k INT, seq INT"))
        assert [(r.k, r.seq) for r in stored.collect()] == [(4, seq)]
    assert sorted(map(tuple, table.read().collect())) == [(i, 8 if i == 4 else 1) for i in range(9)]
    assert sorted(r.k for r in table.read(parts=[1]).collect()) == [1, 4, 7]
    assert len(table._live()[0]) < 4


def test_merge_without_order_replaces_all_rows_of_its_keys(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], None)
    for rows in [("a", 1), ("a", 2), ("b", 1)], [("a", 3)], [("a", 3)]:
        table.merge(spark.createDataFrame(rows, "k STRING, v INT"))
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 1)]


def test_long_chain_resolves_in_few_rounds(spark):
    ids = list(range(1000))
    random.Random(2).shuffle(ids)
    chain = [(max(a, b), min(a, b)) for a, b in zip(ids, ids[1:])]
    links, rounds = star_links(spark.createDataFrame(chain, "high BIGINT, low BIGINT"))
    assert rounds <= 20
    assert {(r.high, r.low) for r in links.collect()} == {(i, 0) for i in range(1, 1000)}


def test_key_shared_by_many_records_joins_them_all(spark):
    df = spark.createDataFrame([(f"n{i:04d}", "shared") for i in range(3000)] + [("a", None)], "node STRING, key STRING")
    assert {r.component for r in connected_components(df).collect()} == {"n0000"}
