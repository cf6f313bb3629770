"""Models by name: trained from a lake table given by address, and kept with a record.

A record says what a model was trained on and how well it does on held-out rows."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool import fs
from tidepool.lake import Lake
from tidepool.ml.classifier import train_classifier

RECORD = "record.json"


def train_from_table(lake: Lake, source: Mapping, name: str, label: str, key: str, features: list[str],
                     holdout: Column, description: str | None = None, **fitting) -> dict:
    """Train and save model ``name`` from the table that ``source`` names by ``dataset``, ``table`` and, if it
    has any, ``groups``; returns its record.  A model of the same name is replaced.

    ``accuracy`` is the share of held-out rows with a label that it predicts, null without such rows."""
    groups = list(source.get("groups") or [])
    rows = lake.read(source["dataset"], source["table"], groups)
    model, held = train_classifier(rows, name, lake.path("models"), label=label, key=key, features=features,
                                   holdout=holdout, description=description or "", **fitting)
    training = rows.where(F.col(label).isNotNull() & ~holdout).count()
    right = F.coalesce(F.col(label) == F.col("predicted"), F.lit(False))
    tested, hits = held.agg(F.count("*"), F.count_if(right)).first()
    record = {"model_name": name, "dataset": source["dataset"], "table_name": source["table"],
              "groups_path": "/".join(groups), "label": label, "model_type": "CLASSIFICATION",
              "description": description or "", "training_rows": training, "held_out_rows": tested,
              "accuracy": hits / tested if tested else None}
    path = f"{model.path}/{RECORD}"
    fs.write_text(lake.spark, path, json.dumps(record, indent=2))
    return record


def model_record(lake: Lake, name: str) -> dict:
    """The record of a saved model."""
    path = lake.path("models", name, RECORD)
    if not fs.exists(lake.spark, path):
        raise KeyError(f"no model {name!r}; known: {fs.subfolders(lake.spark, lake.path('models'))}")
    return json.loads(fs.read_text(lake.spark, path))
