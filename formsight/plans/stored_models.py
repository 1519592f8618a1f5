"""Jobs over stored dense models: scoring, evaluation, gradients and persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.operators import dense
from formsight.runtime import read_table, scratch_path
from formsight.sources.model_store import load_dense_models, save_dense_models


def _models(spark: SparkSession, tables_dir: str, condition=None) -> list[dense.DenseModel]:
    models = read_table(spark, tables_dir, "models")
    if condition is not None:
        models = models.filter(condition)
    return dense.load_models(models, read_table(spark, tables_dir, "weights"))


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and predicted class of every example under every stored model."""
    return dense.predict_proba(read_table(spark, tables_dir, "examples"), _models(spark, tables_dir))


def evaluate_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean regularised cross-entropy and accuracy of every stored model on labelled examples."""
    return dense.evaluate(read_table(spark, tables_dir, "examples"), _models(spark, tables_dir))


def _gradients(spark: SparkSession, tables_dir: str, condition) -> DataFrame:
    models = _models(spark, tables_dir, condition)
    return dense.gradient_table(read_table(spark, tables_dir, "examples"), models)


def gradient_softmax_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss gradient of every weight of the stored models without hidden layers."""
    return _gradients(spark, tables_dir, F.col("n_hidden") == 0)


def gradient_sigmoid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gradients(spark, tables_dir, F.col("activation") == "sigmoid")


def gradient_relu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gradients(spark, tables_dir, F.col("activation") == "relu")


def gradient_tanh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gradients(spark, tables_dir, F.col("activation") == "tanh")


def gradient_leaky_relu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gradients(spark, tables_dir, F.col("activation") == "leaky_relu")


def save_load_dense_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save every stored model to a folder, load it in a new session, return the loaded weights."""
    path = path or scratch_path(spark, "dense-models")
    save_dense_models(read_table(spark, tables_dir, "models"),
                      read_table(spark, tables_dir, "weights"), path)
    _, weights = load_dense_models(spark.newSession(), path)
    return weights.select("model_id", "layer", "i", "j", "value")
