import json
import os

import pytest
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.lake import Lake
from tidepool.sources.files import (clone_table, create_table, ingest_dry_run, ingest_directory, ingest_file,
                                    read_csv_union, register_table, source_kind)
from tidepool.sources import given
from tidepool.sources.snapshots import stored_as_of

# made-up awkward text: empty, null, padded, quoted, multi-line, leading zeros
AWKWARD = [(1, ""), (2, None), (3, "  padded  "), (4, 'say "hi", ok'), (5, "two\nlines\r\nand CR"), (6, "007"),
           (7, "ünï ✓ 汉字")]


def test_ingest_fails_on_malformed_csv_and_dry_run_counts(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        f.write("id,amount\n1,2.5\n2,abc\n3\n4,1.0,extra\n5,\n")
    lake = Lake(spark, f"{scratch}/lake", catalog_prefix="ting")
    with pytest.raises(Exception):
        ingest_file(lake, path, "d", "bad", schema="id BIGINT, amount DOUBLE")
    assert not lake.exists("d", "bad")
    report = {r.column_name: r for r in ingest_dry_run(spark, path, "id BIGINT, amount DOUBLE").collect()}
    assert report["id"].rows == 5 and report["id"].malformed == 3 and report["amount"].nulls == 1


def test_create_table_kinds(spark, scratch, sf0001):
    lake = Lake(spark, f"{scratch}/lake", catalog_prefix="tct")
    assert source_kind({"local_path": "a", "storage_path": "b"}) == "invalid"
    assert source_kind({"nonsense": 1}) == "invalid"
    with pytest.raises(ValueError):
        create_table(lake, "d", "x", {"local_path": "a", "storage_path": "b"})
    assert not lake.exists("d", "x")
    with pytest.raises(ValueError):
        create_table(lake, "d", "y", {"schema": None})
    name = create_table(lake, "d", "e", {"schema": "a BIGINT, b STRING"})
    assert spark.table(name).count() == 0 and spark.table(name).columns == ["a", "b"]


def test_ingest_directory_tree(spark, scratch, sf0001):
    root = f"{scratch}/tree"
    os.makedirs(f"{root}/nation/more")
    given.read(spark, sf0001, "region").toPandas().to_csv(f"{root}/region.csv", index=False)
    nation = given.read(spark, sf0001, "nation").toPandas()
    nation.iloc[:10].to_csv(f"{root}/nation/a.csv", index=False)
    nation.iloc[10:][["n_name", "n_regionkey", "n_nationkey"]].to_csv(f"{root}/nation/more/b.csv", index=False)
    given.read(spark, sf0001, "supplier").toPandas().to_parquet(f"{root}/supplier.parquet", index=False)
    with open(f"{root}/notes.txt", "w") as f:
        f.write("notes\n")
    lake = Lake(spark, f"{scratch}/lake", catalog_prefix="tdir")
    report = {r.entry: r for r in ingest_directory(lake, "tpch", root).collect()}
    assert report["notes.txt"].kind == "skipped"
    back = lake.read("tpch", "nation")
    assert back.count() == 25
    assert sorted(tuple(r) for r in back.select("n_nationkey", "n_name", "n_regionkey").collect()) == sorted(
        tuple(r) for r in given.read(spark, sf0001, "nation").select("n_nationkey", "n_name", "n_regionkey").collect())
    assert lake.read("tpch", "region").count() == 5
    assert lake.read("tpch", "supplier").count() == given.read(spark, sf0001, "supplier").count()


def test_describe_dataset_counts_rows_and_nulls(spark, scratch, sf0001):
    from tidepool.plans.inventory import describe_dataset
    lake = Lake(spark, scratch, catalog_prefix="tdesc")
    for t in ("purchases", "churn_labels"):
        register_table(lake, "d", t, given.table_path(sf0001, t))
    got = {(r.table_name, r.column_name): r for r in describe_dataset(lake, "d").collect()}
    for t in ("purchases", "churn_labels"):
        df = given.read(spark, sf0001, t)
        n = df.count()
        for i, f in enumerate(df.schema.fields):
            r = got[(t, f.name)]
            assert (r.position, r.data_type, r.rows) == (i + 1, f.dataType.simpleString(), n)
            assert r.nulls == df.where(F.col(f.name).isNull()).count()


def test_create_table_dry_run_writes_nothing(spark, scratch, sf0001):
    from tidepool.sources.files import create_table_dry_run
    lake = Lake(spark, f"{scratch}/lake", catalog_prefix="tdry")
    path = given.table_path(sf0001, "churn_labels")
    rep = {r.column_name: r for r in create_table_dry_run(lake, {"storage_path": path}).collect()}
    assert rep["churned"].rows == given.read(spark, sf0001, "churn_labels").count()
    assert lake.tables("requests") == []
    lines = given.read(spark, sf0001, "landed_files")
    rep = {r.column_name: r for r in create_table_dry_run(lake, {"local_path": "upload_000/tiers.csv"}, lines,
                                                          "tier STRING, min_points INT, label STRING").collect()}
    assert rep["tier"].rows == 4 and rep["tier"].malformed == 0


def test_clone_keeps_properties_with_quotes_and_backslashes(spark, scratch):
    lake = Lake.for_job(spark, "clone-properties")
    note = {"note": 'say "hi" \\ it\'s'}
    lake.write_table(spark.range(2), "d", "t", details=note)
    clone_table(lake, ("d", "t"), ("d", "copy"))
    assert json.loads(lake.properties("d", "copy")["details"]) == note


def test_folder_of_csv_files_with_numbers_and_words_in_one_column(spark, scratch):
    os.makedirs(f"{scratch}/up/codes")
    for name, code in (("a", "007"), ("b", "seven")):
        with open(f"{scratch}/up/codes/{name}.csv", "w") as f:
            f.write(f"code,{name}\n{code},1\n")
    lake = Lake.for_job(spark, "mixed-types")
    ingest_directory(lake, "d", f"{scratch}/up")
    assert sorted(r.code for r in lake.read("d", "codes").collect()) == ["007", "seven"]


def test_only_the_chosen_snapshot_is_opened(spark, scratch):
    lake = Lake.for_job(spark, "one-snapshot")
    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-08"), (3, "2024-01-15")], "v INT, snapshot STRING")
    lake.write_table(rows.withColumn("snapshot", F.col("snapshot").cast("date")), "d", "t", partition_by=["snapshot"])
    for when, v in ((None, 3), ("2024-01-10", 2)):
        df = stored_as_of(lake, "d", "t", when)
        assert [r.v for r in df.collect()] == [v]
        assert len(df.inputFiles()) == 1 and "Subquery" not in df._jdf.queryExecution().executedPlan().toString()
        assert df.select(F.input_file_name()).distinct().count() == 1
    assert stored_as_of(lake, "d", "t", "2023-12-31").count() == 0


def test_register_a_path_with_quotes(spark, scratch):
    lake = Lake.for_job(spark, "quotes")
    path = f"{scratch}/ana's files"
    spark.range(3).write.parquet(path)
    assert spark.table(register_table(lake, "d", "t", path)).count() == 3


def test_csv_header_of_two_megabytes(spark, scratch):
    long_name = "x" * (2 << 20)
    path = f"{scratch}/wide.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(f"\ufeffa,{long_name}\n1,2\n")
    assert fs.first_line(spark, path) == f"a,{long_name}"
    found = read_csv_union(spark, [path])
    assert [len(c) for c in found.columns] == [1, 2 << 20] and [tuple(r) for r in found.collect()] == [(1, 2)]


def test_directory_of_files_with_either_line_end(spark, scratch):
    os.makedirs(f"{scratch}/up/t")
    texts = {"lf": 'id,note\n1,"a\nb"\n', "crlf": 'id,note\r\n2,"c\r\nd"\r\n3,e\r\n', "marked": "\ufeffid,note\r\n4,f\r\n"}
    for name, text in texts.items():
        with open(f"{scratch}/up/t/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    lake = Lake(spark, f"{scratch}/lake", catalog_prefix="tends")
    ingest_directory(lake, "d", f"{scratch}/up")
    back = lake.read("d", "t")
    assert back.columns == ["id", "note"]
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a\nb"), (2, "c\nd"), (3, "e"), (4, "f")]
