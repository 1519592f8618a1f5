"""Feature gains, rating consistency and weighted votes, against plain loops and rows worked out by hand."""

from __future__ import annotations

import collections
import math
import re

import pytest

from formsight.operators.knn import weighted_vote
from formsight.plans.survey_model import knn_baseline, knn_distance_weighted
from formsight.plans.survey_text import token_freq_by_label


def test_weighted_votes(spark):
    rows = [(1, "a", 4.0), (1, "a", 4.0), (1, "b", 1.0),  # 1/2 + 1/2 ties with 1
            (2, "a", 4.0), (2, "a", 9.0), (2, "b", 1.0),
            (3, "a", 0.01), (3, "a", 0.01), (3, "b", 0.0)]
    got = weighted_vote(spark.createDataFrame(rows, "q long, _tl string, sq_distance double"), ["q"])
    assert {r["q"]: r["prediction"] for r in got.collect()} == {1: "a", 2: "b", 3: "b"}


def test_plain_votes_beside_weighted_ones_equal_the_baseline(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    plain = {tuple(r) for r in knn_baseline(spark, tables).collect()}
    both = knn_distance_weighted(spark, tables)
    assert {tuple(r) for r in both.select("split", "n", "plain_correct", "plain_accuracy").collect()} == plain


def test_token_counts_need_no_group_per_response(spark, scratch):
    rows = [(1, "Claude", "It is what it is", "what?"), (1, "Claude", "It is what it is", "what?"), (2, "Claude", None, "It"),
            (3, "Gemini", "", None), (4, None, "it", "it")]
    spark.createDataFrame(rows, "response_id long, label string, use_text string, fail_text string").write.parquet(f"{scratch}/responses.parquet")
    found = token_freq_by_label(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [("Claude", "is", 2, 1), ("Claude", "it", 3, 2), ("Claude", "what", 2, 1)]
    keys = re.findall(r"keys=\[(.*?)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("token" in k and "response_id" in k for k in keys)
