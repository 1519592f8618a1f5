"""Stored models: every save is a new version, and only finished ones can be loaded.

A save writes its tables to a folder of their own and names it in ``commits`` last.
Readers follow the latest commit, so a save that fails halfway leaves the earlier model
in use, and a model may be saved to the folder it was loaded from. Earlier versions stay
until someone removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_version(path: str, tables: dict[str, DataFrame], settings: dict | None = None) -> None:
    """Write a model's tables and settings (anything JSON can hold) under ``path``."""
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{path}/versions/{version}/{name}")
    commit = [(time.time_ns(), version, json.dumps(settings or {}))]
    spark.createDataFrame(commit, "saved_at long, version string, settings string").coalesce(1) \
        .write.mode("append").parquet(f"{path}/commits")


def load_version(spark: SparkSession, path: str) -> tuple[Callable[[str], DataFrame], dict]:
    """A reader for the tables of the latest finished save under ``path``, and its settings."""
    last = spark.read.parquet(f"{path}/commits").orderBy(F.desc("saved_at"), "version").first()
    return lambda name: spark.read.parquet(f"{path}/versions/{last['version']}/{name}"), json.loads(last["settings"])


def save_dense_models(models: DataFrame, weights: DataFrame, path: str, settings: dict | None = None) -> None:
    """Save the table of model settings (classes included) and that of their weights under ``path``."""
    weights = (weights.select("model_id", "layer", "i", "j", "value")
               .repartition("model_id").sortWithinPartitions("model_id", "layer", "i", "j"))
    save_version(path, {"models": models, "weights": weights}, settings)


def load_dense_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The ``(models, weights)`` tables last saved under ``path``."""
    table, _ = load_version(spark, path)
    return table("models"), table("weights")
