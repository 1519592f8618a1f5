"""Neighbours over words and features against all pairs."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from formsight.plans import survey_model
from formsight.plans.survey_model import split_responses
from formsight.runtime import read_table

SCHEMA = "id long, features array<double>, words array<string>, label string"


def _all_pairs(train, queries, k):
    bags = {r[0]: (r[1], Counter(r[2] or [])) for r in [*train, *queries]}

    def distance(a, b):
        (x, u), (y, v) = bags[a], bags[b]
        return int(sum((p - q) ** 2 for p, q in zip(x, y)) + sum((u[w] - v[w]) ** 2 for w in u.keys() | v.keys()))
    return {q[0]: sorted((distance(q[0], t[0]), t[0]) for t in train)[:k] for q in queries}


def test_accuracy_equals_all_pairs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    split, _, _ = split_responses(read_table(spark, tables, "responses"), 3, ["use_text", "fail_text"])
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", "use_text", "fail_text")), F.lit(r"[\p{L}\p{N}]+"), 0)
    # Equal response ids are copies, so the position breaks ties as the id does.
    rows = [tuple(r) for r in split.select("ordinal", "features", words, "label", "split").collect()]
    near = _all_pairs([r for r in rows if r[4] == "train"], rows, 3)
    labels, correct = {r[0]: r[3] for r in rows}, Counter()
    for r in rows:
        votes = Counter(labels[t] for _, t in near[r[0]])
        correct[r[4]] += min(votes, key=lambda x: (-votes[x], x)) == r[3]
    found = survey_model.text_feature_knn(spark, tables).collect()
    assert {r["split"]: (r["n"], r["correct"]) for r in found} == {
        s: (sum(r[4] == s for r in rows), n) for s, n in correct.items()}
