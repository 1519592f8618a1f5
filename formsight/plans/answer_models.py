"""Jobs that learn from every survey answer: naive Bayes, and the choice of questions worth asking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.baseline import ASSISTANTS
from formsight.operators.naive_bayes import QUESTIONS, NaiveBayes, likeliest
from formsight.operators.survey import complete_rows
from formsight.plans.survey_model import split_responses
from formsight.plans.uploads import uploaded_records
from formsight.runtime import array_literal, freeze, read_table, scratch_path

_TRIES = "step int, question string, n bigint, correct bigint, accuracy double, chosen boolean"


def train_naive_bayes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Learn from all complete responses, save the model under ``path``, load it and score the test uploads."""
    path = path or scratch_path(spark, "naive-bayes")
    NaiveBayes.fit(complete_rows(read_table(spark, tables_dir, "responses")), "label", ASSISTANTS).save(path)
    records = freeze(uploaded_records(spark, tables_dir, "test"))
    return (NaiveBayes.load(spark.newSession(), path).predict(records, ["file_id", "record_no", "id"])
            .orderBy("file_id", "record_no"))


def choose_survey_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of naive Bayes as questions are added one by one, each time the best of those left.

    Each test row's log scores per question are worked out once. Every step then adds up
    the scores of the questions in use and those of each question tried.
    """
    split, _, _ = split_responses(read_table(spark, tables_dir, "responses"), None, QUESTIONS)
    model = NaiveBayes.fit(split.where("split = 'train'"), "label", ASSISTANTS)
    test = freeze(split.where("split = 'test'").select("ordinal", "label", *QUESTIONS))
    k = range(len(ASSISTANTS))
    per_row = model.answer_scores(test, ["ordinal"]).groupBy("ordinal").agg(*[
        F.max(F.when(F.col("question") == q, F.col("scores"))).alias(q) for q in QUESTIONS])
    none = array_literal([0.0] * len(ASSISTANTS), "double")
    rows = freeze(test.select("ordinal", "label").join(per_row, "ordinal", "left").select(
        "label", *[F.coalesce(q, none).alias(q) for q in QUESTIONS]))
    used, tries = [], []
    for step in range(1, len(QUESTIONS) + 1):
        left = [q for q in QUESTIONS if q not in used]
        hits = []
        for question in left:
            parts = [model.prior(), *map(F.col, [*used, question])]
            scores = F.array(*[sum((p[i] for p in parts[1:]), parts[0][i]) for i in k])
            hits.append(F.count_if(likeliest(scores, ASSISTANTS) == F.col("label")).alias(question))
        found = rows.agg(F.count("*").alias("n"), *hits).first()
        best = max(left, key=lambda q: found[q])
        used.append(best)
        tries += [(step, q, found["n"], found[q], found[q] / found["n"] if found["n"] else None, q == best) for q in left]
    return spark.createDataFrame(tries, _TRIES)


def best_questions(tries: DataFrame) -> list[str]:
    """The questions in use after the most accurate step of ``choose_survey_questions``, the fewest on ties."""
    chosen = sorted((r["step"], r["question"], r["correct"]) for r in tries.where("chosen").collect())
    last = max(chosen, key=lambda r: (r[2], -r[0]))[0]
    return [question for step, question, _ in chosen if step <= last]
