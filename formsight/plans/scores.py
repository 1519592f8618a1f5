"""Jobs over logged class scores: activations, softmax and predicted classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.activations import activate_array, argmax_position, softmax_array
from formsight.runtime import read_table


def activate(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Apply an activation element by element to every logged score row."""
    logits = read_table(spark, tables_dir, "logits")
    return logits.select("score_id", activate_array(F.col("scores"), kind).alias("activated"))


def activate_sigmoid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activate(spark, tables_dir, "sigmoid")


def activate_relu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activate(spark, tables_dir, "relu")


def activate_tanh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activate(spark, tables_dir, "tanh")


def activate_leaky_relu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activate(spark, tables_dir, "leaky_relu")


def softmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every logged score row, stable for very large scores."""
    logits = read_table(spark, tables_dir, "logits")
    return logits.select("score_id", softmax_array(F.col("scores")).alias("probability"))


def logit_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class and its softmax probability for every logged score row.

    Rows whose scores do not match the model's class count or hold a null, NaN
    or infinite value get nulls, as do rows of unknown models.
    """
    logits = read_table(spark, tables_dir, "logits")
    models = read_table(spark, tables_dir, "models").select("model_id", "classes")
    scored = logits.join(models, "model_id", "left")
    z = F.col("scores")
    usable = (z.isNotNull() & F.col("classes").isNotNull() & (F.size(z) == F.size("classes"))
              & (F.size(z) > 0)
              & F.forall(z, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    top = F.array_max(z)
    total = F.aggregate(F.zip_with(z, F.array_repeat(top, F.size(z)), lambda x, m: F.exp(x - m)),
                        F.lit(0.0), lambda acc, e: acc + e)
    return scored.select(
        "score_id", "model_id", "example_id",
        F.when(usable, F.element_at("classes", argmax_position(z))).alias("prediction"),
        F.when(usable, F.lit(1.0) / total).alias("confidence"))
