import math

import pytest
from pyspark.sql import functions as F

from tidepool.ml.classifier import confusion_metrics, load_model, score, train_classifier
from tidepool.plans import models, purchases, touchpoints
from tidepool.sources import given


def test_tier_classifier_is_accurate_reloads_and_handles_unseen_nations(spark, sf001, scratch):
    rows = models.tier_rows(given.read(spark, sf001, "customer")).withColumn(
        "c_nationkey", F.col("c_nationkey").cast("string"))
    model, held = train_classifier(rows, "tier", f"{scratch}/models", label="tier", key="c_custkey",
                                   features=["c_acctbal", "c_nationkey"], holdout=F.col("c_custkey") % 5 == 0,
                                   reg_param=0.01, elastic_net=1.0)
    n = held.count()
    assert held.where("predicted = tier").count() >= 0.99 * n
    loaded = load_model(spark, f"{scratch}/models", "tier")
    fresh = rows.limit(50).withColumn("c_nationkey", F.lit("999"))
    a = {r.c_custkey: r.probability for r in score(model, fresh, keep=["c_custkey"]).collect()}
    b = {r.c_custkey: r.probability for r in score(loaded, fresh, keep=["c_custkey"]).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)
    with pytest.raises(ValueError):
        train_classifier(rows, "x", f"{scratch}/models", label="tier", key="c_custkey", model_type="REGRESSION")


def test_confusion_metrics_follow_from_predictions(spark):
    preds = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "churned INT, predicted INT")
    m = {r.class_label: r for r in confusion_metrics(preds, "churned", "predicted", [0, 1]).collect()}
    assert (m[0].support, m[0].predicted_count, m[0].true_count) == (3, 3, 2)
    assert math.isclose(m[1].precision, 0.5) and math.isclose(m[1].recall, 0.5) and math.isclose(m[1].f1, 0.5)
    assert math.isclose(m[0].accuracy, 0.6) and m[0].accuracy == m[1].accuracy


def test_churn_model_beats_the_majority_class(spark):
    import os
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    preds = models.train_churn_classifier_job(spark, sf01).checkpoint()
    n = preds.count()
    assert n >= 200
    assert preds.where("predicted = churned").count() >= 0.70 * n
    assert preds.where("probability < 0 OR probability > 1").count() == 0


def test_approx_distinct_within_bounds(spark, sf001, duck001):
    got = {r.day: r for r in touchpoints.approx_daily_distinct_visitors_job(spark, sf001).collect()}
    exact = duck001.sql("SELECT CAST(event_time AS DATE), count(DISTINCT anonymous_id), count(DISTINCT customer_id) "
                        "FROM touchpoints GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for day, v, c in exact:
        for est, want in ((got[day].visitors_est, v), (got[day].customers_est, c)):
            assert est == want if want < 100 else abs(est - want) <= 0.05 * want


def test_approx_percentiles_within_rank_bounds(spark, sf001):
    cur = purchases.current_purchases(given.read(spark, sf001, "purchases"))
    got = {r.channel: r for r in purchases.approx_purchase_amount_percentiles(cur).collect()}
    done = cur.where("status = 'completed' AND total_amount IS NOT NULL")
    for ch, r in got.items():
        values = sorted(float(x[0]) for x in done.where(F.col("channel") == ch).select("total_amount").collect())
        n = len(values)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_top_pages_bounds(spark, sf001, duck001):
    got = {r.path: r.views_est for r in touchpoints.approx_top_pages_job(spark, sf001).collect()}
    exact = dict(duck001.sql(
        f"SELECT split_part(page_url, '?', 1), count(*) FROM ({touchpoints.DEDUPLICATED_TOUCHPOINTS_SQL}) "
        "WHERE event_name IN ('page_view', 'product_view') AND page_url IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.005 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert all(p in got for p, c in exact.items() if c > twentieth + 0.01 * n)


def test_scored_churn_equals_held_out_predictions(spark, sf001):
    held = {r.customer_id: r for r in models.train_churn_classifier_job(spark, sf001).collect()}
    scored = {r.customer_id: r for r in models.score_churn_job(spark, sf001).collect()}
    assert set(held) <= set(scored)
    for k, r in held.items():
        assert scored[k].predicted == r.predicted
        assert math.isclose(scored[k].probability, r.probability, rel_tol=1e-9)


def test_feature_without_any_training_value_is_no_obstacle(spark, scratch):
    rows = spark.range(60).select("id", (F.col("id") % 2).cast("int").alias("y"), (F.col("id") % 2 * 4.0).alias("a"),
                                  F.when(F.col("id") % 5 == 0, 1.0).alias("never"))
    _, held = train_classifier(rows, "m", f"{scratch}/models", label="y", key="id", reg_param=0.01)
    assert held.count() == 12 and held.where("predicted = y").count() == 12


def test_json_members_of_other_types_count_as_absent(spark):
    rows = [(1, '{"sku":5,"qty":"2","q":"a"}'), (2, '{"sku":"A"} x'), (3, '{"sku":"A","qty":3}'), (4, "[1]"), (5, None)]
    got = touchpoints.parse_touch_properties(spark.createDataFrame(rows, "touch_id INT, properties STRING")).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == [
        (True, None, None, "a"), (False, None, None, None), (True, "A", 3, None), (False, None, None, None),
        (None, None, None, None)]
