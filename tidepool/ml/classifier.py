"""Named classification models.

A model predicts ``label`` from feature columns of a table.  Numeric features
get a missing-value indicator and a median fill, string features are indexed
and one-hot encoded with unseen values kept in their own slot, so scoring
never fails on new or null values.  Rows with a null label are dropped; the
hold-out is chosen by key, not at random, and every stage (indexers, fill
values, the model) is fitted on training rows only.  Models are saved with
a JSON description under ``<models root>/<name>/``.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (Imputer, IndexToString, OneHotEncoder, SQLTransformer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidepool import fs

MODEL_TYPES = ("CLASSIFICATION",)


@dataclass
class TrainedModel:
    name: str
    path: str
    model: PipelineModel
    label: str
    label_type: str
    key: str
    features: list[str]


def _feature_kinds(df: DataFrame, features: list[str]) -> tuple[list[str], list[str]]:
    numeric, categorical = [], []
    for f in features:
        t = df.schema[f].dataType
        if isinstance(t, NumericType):
            numeric.append(f)
        else:
            categorical.append(f)
    return numeric, categorical


def build_pipeline(df: DataFrame, label: str, numeric: list[str], categorical: list[str],
                   max_iter: int = 100, reg_param: float = 0.0, elastic_net: float = 0.0,
                   never_filled: Collection[str] = ()) -> Pipeline:
    """Features in ``never_filled`` have no value to learn a median from: 0 stands in for theirs."""
    casts = ", ".join([f"CAST(`{c}` AS DOUBLE) AS `_num_{c}`" for c in numeric] +
                      [f"CAST(`{c}` IS NULL AS DOUBLE) AS `_isnull_{c}`" for c in numeric] +
                      [f"COALESCE(CAST(`{c}` AS DOUBLE), 0D) AS `_fill_{c}`" for c in never_filled] +
                      [f"CAST(`{c}` AS STRING) AS `_cat_{c}`" for c in categorical])
    stages = [SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")] if casts else []
    vec_inputs = []
    if numeric:
        known = [c for c in numeric if c not in never_filled]
        if known:
            stages.append(Imputer(strategy="median", inputCols=[f"_num_{c}" for c in known],
                                  outputCols=[f"_fill_{c}" for c in known]))
        vec_inputs += [f"_fill_{c}" for c in numeric] + [f"_isnull_{c}" for c in numeric]
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_idx_{c}", outputCol=f"_oh_{c}", handleInvalid="keep"))
        vec_inputs.append(f"_oh_{c}")
    stages.append(StringIndexer(inputCol="_label_str", outputCol="_label_idx", stringOrderType="alphabetAsc"))
    stages.append(VectorAssembler(inputCols=vec_inputs, outputCol="_features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="_label_idx", maxIter=max_iter,
                                     regParam=reg_param, elasticNetParam=elastic_net, predictionCol="_pred_idx",
                                     probabilityCol="_probability", rawPredictionCol="_raw"))
    return Pipeline(stages=stages)


def train_classifier(df: DataFrame, name: str, models_root: str, label: str, key: str,
                     features: list[str] | None = None, model_type: str = "CLASSIFICATION",
                     holdout: Column | None = None, description: str = "",
                     max_iter: int = 100, reg_param: float = 0.0,
                     elastic_net: float = 0.0) -> tuple[TrainedModel, DataFrame]:
    """Fit and save a model; returns it and its scored held-out rows."""
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unsupported model type {model_type!r}; supported: {MODEL_TYPES}")
    features = list(features or [c for c in df.columns if c not in (label, key)])
    numeric, categorical = _feature_kinds(df, features)
    label_type = df.schema[label].dataType.simpleString()
    data = df.where(F.col(label).isNotNull()).withColumn("_label_str", F.col(label).cast(StringType()))
    held = holdout if holdout is not None else (F.col(key) % 5 == 0)
    train = data.where(~held)
    test = data.where(held)
    filled = train.select(*[F.count(F.col(f"`{c}`")).alias(c) for c in numeric]).first() if numeric else {}
    model = build_pipeline(data, label, numeric, categorical, max_iter, reg_param, elastic_net,
                           [c for c in numeric if not filled[c]]).fit(train)
    path = f"{models_root.rstrip('/')}/{name}"
    model.write().overwrite().save(f"{path}/model")
    meta = {"name": name, "model_type": model_type, "label": label, "label_type": label_type, "key": key,
            "features": features, "numeric": numeric, "categorical": categorical, "description": description,
            "labels": list(model.stages[-3].labels)}
    fs.write_text(df.sparkSession, f"{path}/description.json", json.dumps(meta, indent=2))
    trained = TrainedModel(name, path, model, label, label_type, key, features)
    return trained, score(trained, test, keep=[key, label])


def load_model(spark, models_root: str, name: str) -> TrainedModel:
    path = f"{models_root.rstrip('/')}/{name}"
    meta = json.loads(fs.read_text(spark, f"{path}/description.json"))
    return TrainedModel(name, path, PipelineModel.load(f"{path}/model"), meta["label"], meta["label_type"],
                        meta["key"], meta["features"])


def label_index(model: TrainedModel) -> list[str]:
    return list(model.model.stages[-3].labels)


def score(model: TrainedModel, df: DataFrame, keep: list[str] | None = None,
          positive: str | None = None) -> DataFrame:
    """Predictions in the label's original type, with ``probability``: of
    ``positive`` when given, else of the predicted class."""
    labels = label_index(model)
    scored = model.model.transform(df.withColumn("_label_str", F.lit(labels[0])) if "_label_str" not in df.columns else df)
    to_label = IndexToString(inputCol="_pred_idx", outputCol="_pred_str", labels=labels)
    scored = to_label.transform(scored)
    probs = vector_to_array("_probability")
    if positive is not None:
        prob = probs[labels.index(positive)] if positive in labels else F.lit(0.0)
    else:
        prob = F.array_max(probs)
    cols = [F.col(c) for c in (keep or df.columns) if c != "_label_str"]
    return scored.select(*cols, F.col("_pred_str").cast(model.label_type).alias("predicted"),
                         prob.alias("probability"))


def confusion_metrics(predictions: DataFrame, label: str = "label", predicted: str = "predicted",
                      classes: list | None = None) -> DataFrame:
    """Per class: support, predicted count, true count, precision, recall, F1,
    and the overall accuracy; null where a divisor is zero."""
    counts = predictions.groupBy(F.col(label).alias("_y"), F.col(predicted).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    classes_df = (predictions.sparkSession.createDataFrame([(c,) for c in classes], "class_label INT")
                  if classes is not None else
                  counts.select(F.col("_y").alias("class_label")).union(counts.select("_p")).distinct())
    support = counts.groupBy(F.col("_y").alias("class_label")).agg(F.sum("_n").alias("support"))
    predc = counts.groupBy(F.col("_p").alias("class_label")).agg(F.sum("_n").alias("predicted_count"))
    true = counts.where(F.col("_y") == F.col("_p")).groupBy(F.col("_y").alias("class_label")).agg(
        F.sum("_n").alias("true_count"))
    total = counts.agg(F.sum("_n").alias("_total"), F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_n")))
                       .alias("_right"))
    out = (classes_df.join(support, "class_label", "left").join(predc, "class_label", "left")
           .join(true, "class_label", "left").fillna(0, ["support", "predicted_count", "true_count"]))
    out = out.withColumn("accuracy", total.select(
        (F.coalesce(F.col("_right"), F.lit(0)) / F.col("_total")).cast("double")).scalar())
    p = F.when(F.col("predicted_count") > 0, F.col("true_count") / F.col("predicted_count"))
    r = F.when(F.col("support") > 0, F.col("true_count") / F.col("support"))
    out = out.withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1.cast("double")).select(
        "class_label", F.col("support").cast("long"), F.col("predicted_count").cast("long"),
        F.col("true_count").cast("long"), "precision", "recall", "f1", "accuracy")
