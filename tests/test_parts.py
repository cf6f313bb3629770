import os
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st

from tidepool.sources.parts import order_parts, part_layouts, read_table_frame, union_parts


def _write(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")][0]


def test_column_drift_fills_nulls_in_first_seen_order(spark, scratch):
    p0 = _write(spark, f"{scratch}/p0", [(1, "x"), (2, "y")], "id BIGINT, a STRING")
    p1 = _write(spark, f"{scratch}/p1", [(0.5, 2)], "b DOUBLE, id BIGINT")
    df = union_parts(spark, [p0, p1])
    assert df.columns == ["id", "a", "b"]
    assert sorted(df.collect(), key=lambda r: (r.id, r.a or "")) == sorted(
        [(1, "x", None), (2, "y", None), (2, None, 0.5)], key=lambda r: (r[0], r[1] or ""))


def test_integer_with_double_widens_to_double(spark, scratch):
    p0 = _write(spark, f"{scratch}/p0", [(10,)], "v BIGINT")
    p1 = _write(spark, f"{scratch}/p1", [(2.5,)], "v DOUBLE")
    df = union_parts(spark, [p0, p1])
    assert df.schema["v"].dataType.simpleString() == "double"
    assert sorted(r.v for r in df.collect()) == [2.5, 10.0]


def test_number_with_string_becomes_string(spark, scratch):
    p0 = _write(spark, f"{scratch}/p0", [(7,)], "v BIGINT")
    p1 = _write(spark, f"{scratch}/p1", [("007",)], "v STRING")
    df = union_parts(spark, [p0, p1])
    assert sorted(r.v for r in df.collect()) == ["007", "7"]


def test_no_parts_needs_a_schema(spark):
    with pytest.raises(ValueError):
        union_parts(spark, [])
    assert union_parts(spark, [], schema=spark.range(0).schema).count() == 0


def test_numeric_part_order():
    assert order_parts(["t.10.parquet", "t.2.parquet", "t.0.parquet"]) == ["t.0.parquet", "t.2.parquet",
                                                                           "t.10.parquet"]


def test_twelve_parts_ordinal_equals_id(spark, scratch):
    folder = f"{scratch}/table"
    os.makedirs(folder)
    for i in range(12):
        tmp = f"{scratch}/tmp{i}"
        f = _write(spark, tmp, [(2 * i,), (2 * i + 1,)], "id BIGINT")
        os.rename(f, f"{folder}/t.{i}.parquet")
    rows = read_table_frame(spark, folder, "t").collect()
    assert sorted((r.ordinal, r.id) for r in rows) == [(k, k) for k in range(24)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.integers(-5, 5), min_size=0, max_size=6), min_size=1, max_size=4))
def test_union_and_ordinal_match_pandas_concat(spark, tmp_path_factory, parts):
    folder = str(tmp_path_factory.mktemp("parts"))
    frames = []
    for i, values in enumerate(parts):
        pdf = pd.DataFrame({"v": pd.Series(values, dtype="int64")})
        if i % 2:
            pdf["w"] = pd.Series([float(x) / 2 for x in values], dtype="float64")
        pdf.to_parquet(f"{folder}/t.{i}.parquet", index=False)
        frames.append(pdf)
    want = pd.concat(frames).reset_index(drop=True)
    got = read_table_frame(spark, folder, "t").toPandas().sort_values("ordinal")
    assert list(got["ordinal"]) == list(range(len(want)))
    assert list(got["v"]) == list(want["v"])
    if "w" in want:
        assert [None if pd.isna(x) else x for x in got["w"]] == [None if pd.isna(x) else x for x in want["w"]]


def test_pandas_parts_drop_the_index_and_keep_nanosecond_timestamps(spark, scratch):
    folder = f"{scratch}/pd"
    os.makedirs(folder)
    a = pd.DataFrame({"v": [1, 2]}, index=pd.Index([10, 20]))
    a["ts"] = pd.to_datetime(["2024-01-01 00:00:00.123456789", "2024-01-02 03:04:05.000000000"])
    a.to_parquet(f"{folder}/t.0.parquet")
    b = pd.DataFrame({"v": [3]})
    b.to_parquet(f"{folder}/t.1.parquet", index=False)
    df = read_table_frame(spark, folder, "t")
    assert "__index_level_0__" not in df.columns
    rows = sorted((r.ordinal, r.v, r.ts) for r in df.collect())
    import datetime as dt
    assert rows == [(0, 1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)), (1, 2, dt.datetime(2024, 1, 2, 3, 4, 5)),
                    (2, 3, None)]


def test_folder_with_a_space_keeps_its_rows(spark, scratch):
    for i in range(2):
        src = _write(spark, f"{scratch}/w{i}", [(i,), (i + 10,)], "v INT")
        os.makedirs(f"{scratch}/my parts", exist_ok=True)
        os.rename(src, f"{scratch}/my parts/t.{i}.parquet")
    rows = read_table_frame(spark, f"{scratch}/my parts", "t").collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0), (1, 10), (2, 1), (3, 11)]


def test_decimals_widen_to_one_that_holds_both(spark, scratch):
    p0 = _write(spark, f"{scratch}/p0", [(Decimal("12345678.9"),)], "v DECIMAL(9,1)")
    p1 = _write(spark, f"{scratch}/p1", [(Decimal("0.0001"),)], "v DECIMAL(5,4)")
    df = union_parts(spark, [p0, p1])
    assert df.schema["v"].dataType.simpleString() == "decimal(12,4)"
    assert sorted(r.v for r in df.collect()) == [Decimal("0.0001"), Decimal("12345678.9000")]


def test_decimals_too_wide_for_both_keep_every_digit_as_text(spark, scratch):
    whole, fraction = Decimal("9" * 30), Decimal("0." + "7" * 20)
    p0 = _write(spark, f"{scratch}/p0", [(whole,)], "v DECIMAL(30,0)")
    p1 = _write(spark, f"{scratch}/p1", [(fraction,)], "v DECIMAL(20,20)")
    assert sorted(r.v for r in union_parts(spark, [p0, p1]).collect()) == [str(fraction), str(whole)]


def test_many_parts_are_opened_by_few_jobs_and_leave_the_session_as_it_was(spark, scratch):
    folder = f"{scratch}/many"
    os.makedirs(folder)
    stamp = pd.to_datetime(["2024-01-01 00:00:00.000000001"])
    for i in range(600):
        pdf = pd.DataFrame({"v": [i]})
        if i % 2:
            pdf["ts"] = stamp
        pdf.to_parquet(f"{folder}/t.{i}.parquet", index=False)
    settings_before = dict(spark.conf.getAll)
    spark.sparkContext.setJobGroup("open parts", "open parts")
    try:
        df = read_table_frame(spark, folder, "t")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("open parts")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 6
    assert dict(spark.conf.getAll) == settings_before
    assert df.sparkSession is spark
    rows = df.collect()
    assert sorted((r.ordinal, r.v) for r in rows) == [(i, i) for i in range(600)]
    assert sum(r.ts is not None for r in rows) == 300


def test_parts_with_equal_columns_form_one_group_and_others_their_own(spark, scratch):
    same = [_write(spark, f"{scratch}/s{i}", [(i,)], "v INT") for i in range(2)]
    other = _write(spark, f"{scratch}/o", [(1,)], "v BIGINT")
    missing = f"{scratch}/absent.parquet"
    groups = [paths for paths, _ in part_layouts(spark, [same[0], other, missing, same[1]]).values()]
    assert groups == [same, [other], [missing]]


def test_column_names_with_dots_are_read(spark, scratch):
    p0 = _write(spark, f"{scratch}/p0", [(1,)], "`a.b` INT")
    p1 = _write(spark, f"{scratch}/p1", [(2,)], "`a.b` BIGINT")
    assert sorted(tuple(r) for r in union_parts(spark, [p0, p1]).collect()) == [(1,), (2,)]
