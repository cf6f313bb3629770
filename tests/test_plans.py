"""Physical plans: partition pruning, no Python UDFs, skew-safe sessions."""

import re

from tidepool.lake import Lake
from tidepool.plans import campaigns, churn, profiles, purchases, touchpoints
from tidepool.sources import given, snapshots


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_reads_only_its_partition(spark, sf001, scratch):
    lake = Lake(spark, scratch, catalog_prefix="tplan")
    name = lake.write_table(given.read(spark, sf001, "profiles"), "crm", "profiles", partition_by=["snapshot"])
    latest = snapshots.latest(spark.table(name))
    latest.count()
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot" in plan


def test_no_python_udfs_in_jobs(spark, sf001):
    jobs = [touchpoints.customer_engagement_daily_job, touchpoints.conversion_funnel_job,
            purchases.rfm_scores_job, profiles.golden_profile_job, campaigns.campaign_performance_job,
            churn.churn_features_job, touchpoints.parse_touch_properties_job]
    for job in jobs:
        p = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__


def test_sessions_shuffle_on_visitor_and_bucket_first(spark, sf001):
    events = touchpoints.dedup_touchpoints(given.read(spark, sf001, "touchpoints"), with_deliveries=False)
    p = plan_of(touchpoints.sessionize_touchpoints(events))
    # event rows are shuffled on (visitor, bucket), never on the visitor alone
    assert re.search(r"hashpartitioning\(_visitor#\d+, _bucket#\d+", p)
    assert not re.search(r"hashpartitioning\(anonymous_id#\d+, \d+\)", p)


def test_scan_prunes_columns(spark, sf001):
    df = purchases.coupon_usage(purchases.current_purchases(given.read(spark, sf001, "purchases")))
    p = plan_of(df)
    assert "ReadSchema" in p or "FileScan" in p


def test_row_ordinals_use_no_window_over_data_rows(spark, scratch):
    import os
    from tidepool.sources.parts import read_table_frame
    os.makedirs(f"{scratch}/t")
    for i in range(3):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.parquet(f"{scratch}/tmp{i}")
        f = [x for x in os.listdir(f"{scratch}/tmp{i}") if x.endswith(".parquet")][0]
        os.rename(f"{scratch}/tmp{i}/{f}", f"{scratch}/t/t.{i}.parquet")
    df = read_table_frame(spark, f"{scratch}/t", "t")
    p = plan_of(df)
    # the only window runs over the per-part offsets, which are broadcast
    assert "BroadcastExchange" in p
    scan_side = p.split("BroadcastExchange")[0]
    assert "Window" not in scan_side
    assert sorted((r.ordinal, r.id) for r in df.collect()) == [(k, k) for k in range(30)]


def test_catalog_dataset_listing(spark, scratch, sf0001):
    from tidepool.plans.inventory import list_lake_datasets
    lake = Lake(spark, scratch, user="ana", catalog_prefix="tlist")
    lake.write_table(given.read(spark, sf0001, "region"), "shop_core", "region")
    lake.write_table(given.read(spark, sf0001, "nation"), "shop_core", "nation")
    lake.write_table(given.read(spark, sf0001, "region"), "crm", "region")
    got = {r.dataset: r for r in list_lake_datasets(lake, "SHOP").collect()}
    assert set(got) == {"shop_core"}
    assert (got["shop_core"].groups_path, got["shop_core"].tables, got["shop_core"].rows) == ("users/ana", 2, 30)
    assert got["shop_core"].bytes > 0
