"""A trained survey classifier that carries its own feature encoder.

The encoder is the option classes met in training, so records can be scored with the
stored folder alone: neither the training data nor its classes are needed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formsight.operators.dense import DenseModel, load_models, model_tables, predict_proba
from formsight.operators.survey import feature_vector
from formsight.sources.model_store import load_version, save_dense_models


@dataclass
class SurveyClassifier:
    """A dense model and, per multi-select question, the options that are its features."""
    model: DenseModel
    options: dict[str, list[str]]

    def predict(self, records: DataFrame, keys: list[str]) -> DataFrame:
        """``keys``, class probabilities and predicted class of raw survey records.

        Both are null where a record gives no rating for one of the feature questions.
        """
        features = records.select(*keys, feature_vector(self.options).alias("features"))
        return predict_proba(features, [self.model], keys)

    def save(self, path: str) -> None:
        """Write the model, its classes and its encoder under ``path``."""
        spark = SparkSession.active()
        save_dense_models(*model_tables(spark, [self.model]), path, {"options": self.options})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SurveyClassifier":
        """The classifier last saved under ``path``."""
        table, settings = load_version(spark, path)
        return SurveyClassifier(load_models(table("models"), table("weights"))[0], settings["options"])
