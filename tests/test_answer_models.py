"""Naive Bayes over survey answers against a plain loop."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from formsight.functions.baseline import ASSISTANTS
from formsight.functions.options import MULTI_SELECT_QUESTIONS, SURVEY_OPTIONS
from formsight.operators import naive_bayes
from formsight.operators.naive_bayes import QUESTIONS, NaiveBayes
from formsight.plans import answer_models
from formsight.plans.survey_model import split_responses


def _items(row) -> list[tuple[str, str]]:
    out = []
    for q in QUESTIONS:
        text = row[q] or ""
        if q in MULTI_SELECT_QUESTIONS:
            out += [(q, o) for o in SURVEY_OPTIONS if o in text]
        elif q.endswith("_text"):
            out += [(q, w) for w in re.findall(r"[^\W_]+", text.lower())]
        else:
            out += [(q, str(int(m[0]))) for m in [re.match("[0-9]+", text)] if m]
    return out


class _Plain:
    def __init__(self, rows):
        self.rows = Counter(r["label"] for r in rows if r["label"] in ASSISTANTS)
        self.counts = Counter((r["label"], *i) for r in rows if r["label"] in ASSISTANTS for i in _items(r))
        self.totals, self.known = Counter(), {i[1:] for i in self.counts}
        for (label, q, _), n in self.counts.items():
            self.totals[label, q] += n
        self.distinct = Counter(q for q, _ in self.known)

    def scores(self, row, questions=tuple(QUESTIONS)):
        out = []
        for label in ASSISTANTS:
            score = math.log(self.rows[label] / sum(self.rows.values()))
            for q, item in _items(row):
                if q in questions and (q, item) in self.known:
                    score += math.log((self.counts[label, q, item] + 1) / (self.totals[label, q] + self.distinct[q]))
            out.append(score)
        return out

    def predict(self, row, questions=tuple(QUESTIONS)):
        scores = self.scores(row, questions)
        return next(c for c, s in zip(ASSISTANTS, scores) if s >= max(scores) - 1e-9)


def test_questions_are_added_best_first(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    tries = answer_models.choose_survey_questions(spark, tables)
    split, _, _ = split_responses(spark.read.parquet(f"{tables}/responses.parquet"), None, QUESTIONS)
    rows = split.collect()
    plain, test = _Plain([r for r in rows if r["split"] == "train"]), [r for r in rows if r["split"] == "test"]
    used, expected = [], []
    while len(used) < len(QUESTIONS):
        hits = {q: sum(plain.predict(r, [*used, q]) == r["label"] for r in test) for q in QUESTIONS if q not in used}
        used.append(max(hits, key=hits.get))
        expected += [(len(used), q, len(test), n, q == used[-1]) for q, n in hits.items()]
    assert [(r["step"], r["question"], r["n"], r["correct"], r["chosen"]) for r in tries.collect()] == expected
    best = answer_models.best_questions(tries)
    assert best == used[:len(best)]


def test_a_model_without_rows(spark):
    row = ["3 - x"] * 2 + ["Math computations"] * 2 + ["1"] * 2 + ["a b", None]
    rows = spark.createDataFrame([(1, "Other", *row)], "id long, label string, " + ", ".join(f"{q} string" for q in QUESTIONS))
    assert tuple(NaiveBayes.fit(rows, "label", ASSISTANTS).predict(rows, ["id"]).first()) == (1, None, None)
    one = NaiveBayes.fit(rows, "label", ["Other", "None"]).predict(rows, ["id"]).first()
    assert one["probability"] == [1.0, 0.0] and one["prediction"] == "Other"


def test_scoring_keeps_no_group_per_item_of_a_row(spark):
    row = ["3 - x"] * 2 + ["Math computations"] * 2 + ["1"] * 2 + ["a b a", None]
    rows = spark.createDataFrame([(1, *row)], "id long, " + ", ".join(f"{q} string" for q in QUESTIONS))
    items = naive_bayes._items(rows, ["id"])
    assert sorted(r["item"] for r in items.where("question = 'use_text'").collect()) == ["a", "a", "b"]
    assert "Aggregate" not in items._jdf.queryExecution().toString()
