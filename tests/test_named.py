"""Tables and datasets that the user names: replaced, copied, delivered, trained from and erased from."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.lake import Lake
from tidepool.ml.registry import model_record, train_from_table
from tidepool.operators.keyed import KeyedTable
from tidepool.plans.erasure import erase_customers, withdrawn_customers
from tidepool.plans.inventory import list_lake_datasets
from tidepool.sources.snapshots import stored_as_of
from tidepool.sources.query import run_sql

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture()
def lake(spark):
    return Lake.for_job(spark, "named-test")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def failing(spark):
    return spark.range(3).select(F.raise_error(F.lit("stopped midway")).cast("int").alias("a"))


def test_a_replaced_table_is_old_or_complete(spark, lake):
    name = lake.replace_table(spark.sql("SELECT 1 AS a"), "derived", "t", ["x"], zone="clean", details={"by": "it's \\ me"})
    with pytest.raises(Exception, match="stopped midway"):
        lake.replace_table(failing(spark), "derived", "t", ["x"])
    assert rows(spark.table(name)) == [(1,)]
    lake.replace_table(spark.table(name).selectExpr("a + 1 AS b", "'new' AS c"), "derived", "t", ["x"], zone="derived")
    assert rows(lake.read("derived", "t", ["x"])) == [(2, "new")]
    assert rows(run_sql(spark, f"SELECT c FROM {name}")) == [("new",)]
    assert lake.tables("derived", ["x"]) == ["t"] and lake.properties("derived", "t", ["x"])["zone"] == "derived"
    assert [(r.tables, r.rows) for r in list_lake_datasets(lake).collect()] == [(1, 1)]
    lake.write_table(spark.range(1), "derived", "fixed", ["x"])
    with pytest.raises(ValueError, match="replace_table"):
        lake.replace_table(spark.range(1), "derived", "fixed", ["x"])


def test_the_latest_snapshot_is_the_greatest_by_type(spark, lake):
    snapshots = spark.range(8, 11).select("id", F.lit("eu").alias("region"), F.col("id").cast("int").alias("snapshot"))
    lake.replace_table(snapshots, "d", "t", partition_by=["region", "snapshot"])
    assert [r.id for r in stored_as_of(lake, "d", "t").collect()] == [10]
    assert [r.id for r in stored_as_of(lake, "d", "t", "9").collect()] == [9]


def test_datasets_of_empty_tables_are_listed(spark, lake):
    lake.write_table(spark.range(0), "empty", "t")
    lake.write_table(spark.range(3), "full", "t")
    lake.write_table(spark.range(0), "full", "u")
    assert {r.dataset: (r.tables, r.rows) for r in list_lake_datasets(lake).collect()} == {"empty": (1, 0), "full": (2, 3)}


def test_models_have_records(spark, lake):
    draw = random.Random(1)
    made = [(i, draw.random(), None) for i in range(200)]
    lake.write_table(spark.createDataFrame([(i, x, None if i % 50 == 0 else "yes" if x > 0.5 else "no") for i, x, _ in made],
                                           "id INT, x DOUBLE, y STRING"), "features", "t", ["g"])
    source = {"dataset": "features", "table": "t", "groups": ["g"]}
    train_from_table(lake, source, "m", "y", "id", ["x"], F.col("id") % 5 == 0)
    record = model_record(lake, "m")
    assert source == {"dataset": "features", "table": "t", "groups": ["g"]}
    assert (record["training_rows"], record["held_out_rows"], record["groups_path"], record["description"]) == (160, 36, "g", "")
    assert record["accuracy"] > 0.9
    with pytest.raises(KeyError, match="no model 'other'"):
        model_record(lake, "other")


def test_erasure_covers_old_snapshots_and_can_be_repeated(spark, lake):
    profiles = [("crm", "a", 1, 1), ("crm", "a", None, 2), ("crm", "b", 2, 2), ("crm", "c", None, 1), ("shop", "1", 1, 3)]
    tables = {"profiles": spark.createDataFrame(profiles, "source STRING, source_key STRING, customer_id INT, snapshot INT"),
              "profile_changes": spark.createDataFrame([("crm", "a", "x"), ("crm", "b", "y")],
                                                       "source STRING, source_key STRING, op STRING")}
    for table in ("touchpoints", "purchases", "churn_labels"):
        tables[table] = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "z")], "customer_id INT, v STRING")
    for table, given in tables.items():
        lake.write_table(given, "crm", table, partition_by=["snapshot"] if table == "profiles" else None)
    asked = spark.createDataFrame([(1,), (1,), (None,), (77,)], "customer_id INT")
    found = {r.table_name: tuple(r)[1:4] for r in erase_customers(lake, "crm", None, asked).collect()}
    assert found == {"touchpoints": (4, 2, 2), "purchases": (4, 2, 2), "churn_labels": (4, 2, 2),
                     "profile_changes": (2, 1, 1), "profiles": (5, 3, 2)}
    assert rows(lake.read("crm", "profiles")) == [("crm", "b", 2, 2), ("crm", "c", None, 1)]
    assert rows(lake.read("crm", "touchpoints")) == [(2, "y"), (None, "z")]
    again = erase_customers(lake, "crm", None, asked).collect()
    assert all(r.rows_erased == 0 and r.superseded == [] and r.rows_before == found[r.table_name][2] for r in again)


def test_withdrawn_customers_follow_the_last_change(spark):
    columns = "source STRING, source_key STRING, op STRING, seq INT, change_id INT, changed_at INT, " + ", ".join(
        f"{c} STRING" for c in ("email", "phone", "first_name", "last_name", "city", "loyalty_tier", "marketing_opt_in"))
    rest = (0, *[None] * 7)
    changes = spark.createDataFrame([("crm", "a", "DELETE", 2, 1, *rest), ("crm", "a", "UPDATE", 1, 9, *rest),
                                     ("crm", "b", "DELETE", 1, 2, *rest), ("crm", "b", "INSERT", 1, 3, *rest)], columns)
    profiles = spark.createDataFrame([("crm", "a", 5), ("crm", "a", None), ("crm", "b", 6)],
                                     "source STRING, source_key STRING, customer_id INT")
    assert rows(withdrawn_customers(profiles, changes)) == [(5,)]


def test_keyed_tables_erase_from_all_versions(spark, lake):
    table = KeyedTable(spark, lake.path("state"), ["id"], [F.col("v").desc()])
    for v in (1, 2):
        table.merge(spark.range(4).select("id", (F.col("id") % 2).alias("customer"), F.lit(v).alias("v")))
    gone = spark.createDataFrame([(1,)], "customer LONG")
    old = table.erase(gone)
    assert rows(table.read()) == [(0, 0, 2), (2, 0, 2)] and len(old) == 2 and all(fs.exists(spark, p) for p in old)
    assert table.erase(gone) == []
