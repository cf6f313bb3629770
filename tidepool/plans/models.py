"""Churn and tier classifier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.lake import Lake
from tidepool.ml.classifier import confusion_metrics, load_model, score, train_classifier
from tidepool.plans.churn import FEATURE_COLUMNS, features_from_tables
from tidepool.sources import given

CHURN_MODEL = "churn"
TIER_MODEL = "customer_tier"
TIER_THRESHOLD = 5000
# A small L1 penalty keeps the one-hot nation columns from absorbing the
# separating boundary that the balance alone draws.


def train_churn(lake: Lake, features: DataFrame):
    return train_classifier(features, CHURN_MODEL, lake.path("models"), label="churned", key="customer_id",
                            features=FEATURE_COLUMNS, holdout=F.col("customer_id") % 5 == 0,
                            description="Predicts churn in the quarter after the label date "
                                        "from purchases and interactions before it.")


def _churn_predictions(model, held: DataFrame) -> DataFrame:
    scored = score(model, held, keep=["customer_id", "churned"], positive="1")
    return scored.select("customer_id", "churned",
                         (F.col("probability") >= 0.5).cast("int").alias("predicted"), "probability")


def train_churn_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "train-churn")
    features = features_from_tables(spark, tables_dir).checkpoint()
    model, _ = train_churn(lake, features)
    held = features.where(F.col("churned").isNotNull() & (F.col("customer_id") % 5 == 0))
    return _churn_predictions(model, held)


def evaluate_churn_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = train_churn_classifier_job(spark, tables_dir).checkpoint()
    return confusion_metrics(preds, label="churned", predicted="predicted", classes=[0, 1])


def score_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the churn model, load it back from storage and score
    every customer with features, labelled or not."""
    lake = Lake.for_job(spark, "score-churn")
    features = features_from_tables(spark, tables_dir).checkpoint()
    train_churn(lake, features)
    loaded = load_model(spark, lake.path("models"), CHURN_MODEL)
    scored = score(loaded, features, keep=["customer_id"] + FEATURE_COLUMNS, positive="1")
    return scored.select("customer_id", *FEATURE_COLUMNS,
                         (F.col("probability") >= 0.5).cast("int").alias("predicted"), "probability")


def tier_rows(customer: DataFrame) -> DataFrame:
    tier = F.when(F.col("c_acctbal") >= TIER_THRESHOLD, "high").otherwise("low")
    return customer.select("c_custkey", "c_acctbal", "c_nationkey", tier.alias("tier"))


def train_tier_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "train-tier")
    rows = tier_rows(given.read(spark, tables_dir, "customer")).withColumn(
        "c_nationkey", F.col("c_nationkey").cast("string"))
    model, held = train_classifier(rows, TIER_MODEL, lake.path("models"), label="tier", key="c_custkey",
                                   features=["c_acctbal", "c_nationkey"],
                                   holdout=F.col("c_custkey") % 5 == 0, max_iter=100,
                                   reg_param=0.01, elastic_net=1.0,
                                   description="Customer tier (high: balance >= 5000) from balance and nation.")
    return held.select("c_custkey", "tier", F.col("predicted").alias("predicted_tier"), "probability")
