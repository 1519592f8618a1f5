"""Naive Bayes over survey answers: every answer counts, free text word by word.

An answer gives items: a rating question its rating, a multi-select question each option
chosen, and a text question every word as often as it occurs. The model is a table of how
often each item occurs per class, so it grows with the vocabulary and never leaves Spark.
A missing answer gives no item, and items never met in training are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.options import MULTI_SELECT_QUESTIONS, chosen_options
from formsight.functions.ratings import RATING_QUESTIONS, parse_rating
from formsight.functions.text import TEXT_FIELDS, tokens
from formsight.operators.joins import spread_join
from formsight.runtime import array_literal, freeze
from formsight.sources.model_store import load_version, save_version

QUESTIONS = ["academic", "subopt_freq", *MULTI_SELECT_QUESTIONS, "expect_refs", "verify_freq", *TEXT_FIELDS]
# Classes whose probabilities differ by less than this share are tied.
_TIE = 1e-9


def _items(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row ``keys, question, item`` per item of each row, as often as it occurs."""
    def answer(question: str) -> Column:
        column = F.col(question)
        if question in RATING_QUESTIONS:
            items = F.array_compact(F.array(parse_rating(column).cast("string")))
        elif question in MULTI_SELECT_QUESTIONS:
            items = chosen_options(column)
        else:
            items = tokens(column)
        return F.struct(F.lit(question).alias("question"), items.alias("items"))
    answers = rows.select(*keys, F.explode(F.array(*map(answer, QUESTIONS))).alias("a"))
    return answers.select(*keys, "a.question", F.explode("a.items").alias("item"))


def likeliest(scores: Column, classes: list[str]) -> Column:
    """The class with the highest log score; of tied ones, the first."""
    first = F.array_position(F.transform(scores, lambda x: x >= F.array_max(scores) - _TIE), True)
    return F.element_at(array_literal(classes, "string"), first.cast("int"))


@dataclass
class NaiveBayes:
    """``items`` holds ``question, item, counts`` (one count per class); ``rows`` the training rows per class."""
    items: DataFrame
    classes: list[str]
    rows: list[int]

    @staticmethod
    def fit(rows: DataFrame, label: str, classes: list[str]) -> "NaiveBayes":
        """Count the items of all rows whose label is exactly one of ``classes``; repeated rows count each."""
        known = rows.where(F.col(label).isin(classes)).select(*QUESTIONS, F.col(label).alias("class"))
        counted = _items(known, ["class"]).groupBy("class", "question", "item").agg(F.count("*").alias("n"))
        counts = [F.coalesce(F.sum(F.when(F.col("class") == c, F.col("n"))), F.lit(0)).cast("long") for c in classes]
        sizes = dict(map(tuple, known.groupBy("class").count().collect()))
        return NaiveBayes(freeze(counted.groupBy("question", "item").agg(F.array(*counts).alias("counts"))),
                          classes, [sizes.get(c, 0) for c in classes])

    def prior(self) -> Column:
        """Log share of each class among the training rows; minus infinity for one without any."""
        return F.transform(array_literal(self.rows, "double"), lambda n: F.when(
            n > 0, F.ln(n / sum(self.rows))).otherwise(F.lit(float("-inf"))))

    def weights(self) -> DataFrame:
        """``question, item, weights``: what an item adds to the log score of each class."""
        k = range(len(self.classes))
        totals = self.items.groupBy("question").agg(
            F.array(*[F.sum(F.col("counts")[i]) for i in k]).alias("totals"), F.count("*").alias("distinct"))
        # There is one row per question.
        each = [F.ln((F.col("counts")[i] + 1) / (F.col("totals")[i] + F.col("distinct"))) for i in k]
        return self.items.join(F.broadcast(totals), "question").select("question", "item", F.array(*each).alias("weights"))

    def answer_scores(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """``keys, question, scores``: the log score per class that each question of a row adds.

        ``keys`` must name a row. Questions without a known item are left out.
        """
        name = F.struct("question", "item")
        # Items are not counted per row: a task would hold nearly all of them, and their weights add up anyway.
        asked = freeze(_items(rows, keys).withColumn("name", name).drop("question", "item"))
        known = freeze(self.weights().withColumn("name", name).drop("question", "item"))
        added = [F.sum(F.col("weights")[i]) for i in range(len(self.classes))]
        return (spread_join(asked, known, "name").where(F.col("weights").isNotNull())
                .groupBy(*keys, F.col("name.question").alias("question")).agg(F.array(*added).alias("scores")))

    def predict(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """``keys, probability, prediction`` for every row; both are null if the model has seen no row."""
        k = range(len(self.classes))
        answers = self.answer_scores(rows, keys).groupBy(*keys).agg(
            F.array(*[F.sum(F.col("scores")[i]) for i in k]).alias("scores"))
        none = array_literal([0.0] * len(self.classes), "double")
        same = [F.col(f"rows.{key}").eqNullSafe(F.col(f"answers.{key}")) for key in keys]
        scores = F.zip_with(F.coalesce("answers.scores", none), self.prior(), lambda a, b: a + b)
        scored = rows.alias("rows").join(answers.alias("answers"), same, "left").select(
            *[f"rows.{key}" for key in keys], scores.alias("scores"))
        if not sum(self.rows):
            return scored.select(*keys, F.lit(None).cast("array<double>").alias("probability"),
                                 F.lit(None).cast("string").alias("prediction"))
        scaled = F.transform("scores", lambda x: F.exp(x - F.array_max("scores")))
        return scored.withColumn("scaled", scaled).select(
            *keys, F.transform("scaled", lambda x: x / F.aggregate("scaled", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
            likeliest(F.col("scores"), self.classes).alias("prediction"))

    def save(self, path: str) -> None:
        """Write the classes and item counts under ``path``."""
        save_version(path, {"items": self.items}, {"classes": self.classes, "rows": self.rows})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayes":
        """The model last saved under ``path``."""
        table, settings = load_version(spark, path)
        return NaiveBayes(table("items"), **settings)
