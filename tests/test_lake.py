import pytest

from tidepool.lake import Lake, check_segment, resolve_groups


def test_groups_without_default_space_extend_the_user_space():
    assert resolve_groups(["a", "b"], "test_user") == ["users", "test_user", "a", "b"]
    assert resolve_groups(None, "test_user") == ["users", "test_user"]


def test_groups_with_default_space_replace_it():
    assert resolve_groups(["a", "b"], "test_user", ["users", "test_user"]) == ["a", "b"]
    assert resolve_groups(None, "test_user", ["team", "x"]) == ["team", "x"]


@pytest.mark.parametrize("bad", ["", "A", "a__b", "_a", "a-b", "a b"])
def test_segments_are_checked(bad):
    with pytest.raises(ValueError):
        check_segment(bad)


def test_arguments_are_not_mutated():
    groups = ["a"]
    resolve_groups(groups, "u")
    assert groups == ["a"]


def test_write_table_records_zone_and_details_and_refuses_existing(spark, scratch):
    lake = Lake(spark, scratch, user="test_user", catalog_prefix="tlake")
    df = spark.createDataFrame([("v1", "v2")], "h1 STRING, h2 STRING")
    lake.write_table(df, "test_dataset", "test_table", zone="raw", details={"k": "v"})
    props = lake.properties("test_dataset", "test_table")
    assert props["zone"] == "raw" and '"k": "v"' in props["details"]
    assert lake.database("test_dataset") == "tlake__users__test_user__test_dataset"
    with pytest.raises(Exception):
        lake.write_table(df, "test_dataset", "test_table")
    assert lake.read("test_dataset", "test_table").count() == 1
