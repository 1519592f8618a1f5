"""Nearest-neighbour search against worked examples and brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from formsight.operators.knn import KnnModel, _probe_batches, build_index, search, vote
from formsight.operators.ordinal import ordered_split
from formsight.operators.survey import survey_examples

# A tiny made-up survey: row 3 lacks a rating and row 8 answers with the token None.
TINY_SURVEY = [
    (0, "5 - Very likely", "2 - Rarely", "Math computations,Writing or debugging code", "Explaining complex concepts simply", "ChatGPT"),
    (1, "4 - Likely", "2 - Rarely", "Math computations", "Explaining complex concepts simply", "ChatGPT"),
    (2, "3 - Neutral", "3 - Sometimes", "Writing or debugging code,Data processing or analysis", "Math computations", "Claude"),
    (3, None, "3 - Sometimes", "Writing or debugging code", "Math computations", "Claude"),
    (4, "3 - Neutral", "2 - Rarely", "Writing or debugging code", "Math computations", "Claude"),
    (5, "1 - Not at all", "4 - Often", "Explaining complex concepts simply", "Math computations,Writing or debugging code", "Gemini"),
    (6, "2 - Unlikely", "4 - Often", "Other (notes, email)", "Writing or debugging code", "Gemini"),
    (7, "4 - Likely", "3 - Sometimes", "Writing or debugging code,Data processing or analysis", "Math computations", "Claude"),
    (8, "2 - Unlikely", "5 - Very often", "None", "Math computations", "Gemini"),
    (9, "5 - Very likely", "1 - Never", "Math computations,Explaining complex concepts simply", "Other (notes, email)", "ChatGPT"),
    (10, "1 - Not at all", "5 - Very often", "Explaining complex concepts simply", "Writing or debugging code", "Gemini"),
    (11, "3 - Neutral", "3 - Sometimes", "Math computations", "Writing or debugging code", "Claude"),
]
SCHEMA = "response_id bigint, academic string, subopt_freq string, best_tasks string, subopt_tasks string, label string"
EXPECTED = {  # response_id: (neighbours, squared distances, prediction)
    0: ([0, 1, 7], [0, 2, 6], "ChatGPT"), 1: ([1, 0, 4], [0, 2, 5], "ChatGPT"),
    2: ([2, 7, 4], [0, 1, 2], "Claude"), 4: ([4, 2, 7], [0, 2, 3], "Claude"),
    5: ([5, 6, 2], [0, 3, 9], "Gemini"), 6: ([6, 5, 2], [0, 3, 6], "Gemini"),
    7: ([7, 2, 4], [0, 1, 3], "Claude"), 9: ([0, 1, 4], [4, 4, 9], "ChatGPT"),
    10: ([5, 6, 2], [2, 3, 13], "Gemini"), 11: ([6, 1, 2], [3, 4, 5], "ChatGPT"),
}


def test_tiny_survey_neighbours_and_votes(spark):
    rows, classes = survey_examples(spark.createDataFrame(TINY_SURVEY, SCHEMA))
    assert classes["subopt_tasks"] == ["Explaining complex concepts simply", "Math computations",
                                       "Writing or debugging code"]
    split, n, n_train = ordered_split(rows, ["response_id"])
    assert (n, n_train) == (10, 7)
    train = split.filter(F.col("split") == "train")
    index = build_index(train, 3, "response_id", "features", "label")
    neighbours = search(index, split, "features", 3)
    joined = split.join(neighbours.withColumnRenamed("_qf", "features"), "features")
    got = {}
    for r in joined.collect():
        got.setdefault(r["response_id"], []).append((r["rank"], r["_tid"], r["sq_distance"]))
    for rid, (ids, dists, _) in EXPECTED.items():
        ranked = sorted(got[rid])
        assert [t for _, t, _ in ranked] == ids
        assert [d for _, _, d in ranked] == dists
    votes = vote(neighbours, ["_qf"])
    preds = {r["response_id"]: r["prediction"] for r in
             split.join(votes.withColumnRenamed("_qf", "features"), "features").collect()}
    assert preds == {rid: p for rid, (_, _, p) in EXPECTED.items()}


def _brute_force(train, queries, k):
    out = {}
    for qid, q in queries:
        order = sorted(train, key=lambda t: (float(np.sum((np.array(q) - np.array(t[1])) ** 2)), t[0]))
        out[qid] = [t[0] for t in order[:k]]
    return out


def test_exact_search_matches_brute_force_with_ties_and_a_hot_vector(spark):
    rnd = random.Random(7)
    hot = [1.0, 1.0, 0.0]
    train = [(i, hot if i % 3 == 0 else [float(rnd.randint(0, 3)), float(rnd.randint(0, 3)),
                                         float(rnd.randint(0, 1))], "abc"[i % 3]) for i in range(300)]
    queries = [(1000 + i, [float(rnd.randint(0, 4)), float(rnd.randint(0, 4)), float(rnd.randint(0, 1))])
               for i in range(80)]
    tdf = spark.createDataFrame(train, "id bigint, f array<double>, label string").repartition(5)
    qdf = spark.createDataFrame(queries, "qid bigint, f array<double>")
    for k in (1, 3, 7):
        index = build_index(tdf, k, "id", "f", "label", vectors_per_cell=3, block_rows=16)
        found = search(index, qdf, "f", k)
        got = {}
        for r in qdf.join(found.withColumnRenamed("_qf", "f"), "f").collect():
            got.setdefault(r["qid"], []).append((r["rank"], r["_tid"]))
        expected = _brute_force(train, queries, k)
        assert {q: [t for _, t in sorted(v)] for q, v in got.items()} == expected


def test_saved_model_scores_identically(spark, scratch):
    rows, classes = survey_examples(spark.createDataFrame(TINY_SURVEY, SCHEMA))
    model = KnnModel(rows, 3, "response_id", "features", "label", {"classes": classes})
    model.save(f"{scratch}/m")
    model.save(f"{scratch}/m")
    loaded = KnnModel.load(spark.newSession(), f"{scratch}/m")
    assert loaded.settings == {"classes": classes} and loaded.k == 3
    a = sorted(tuple(r) for r in model.predict(rows).select("response_id", "prediction").collect())
    b = sorted(tuple(r) for r in loaded.predict(rows).select("response_id", "prediction").collect())
    assert a == b


def test_query_parts_give_the_same_neighbours(spark):
    rnd = random.Random(3)
    train = [(i, [float(rnd.randint(0, 5)), float(rnd.randint(0, 5))], "ab"[i % 2]) for i in range(200)]
    queries = [(i, [float(rnd.randint(0, 6)), float(rnd.randint(0, 6))]) for i in range(60)]
    tdf = spark.createDataFrame(train, "id bigint, f array<double>, label string")
    qdf = spark.createDataFrame(queries, "qid bigint, f array<double>")
    index = build_index(tdf, 3, "id", "f", "label", vectors_per_cell=4, block_rows=8)
    found = search(index, qdf, "f", 3, query_block=5)
    got = {}
    for r in qdf.join(found.withColumnRenamed("_qf", "f"), "f").collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["_tid"]))
    assert {q: [t for _, t in sorted(v)] for q, v in got.items()} == _brute_force(train, queries, 3)


def test_pivot_distances_are_measured_for_few_rows_at_a_time():
    x = np.random.default_rng(2).normal(size=(1000, 3))
    batch = pa.record_batch([pa.array(range(1000)), pa.array(x.tolist())], ["_qid", "_qf"])
    parts = list(_probe_batches(iter([batch]), x[:50], np.ones(50, int), np.full(50, 0.5), 3))
    asked = [set(part.column("_qid").to_pylist()) for part in parts]
    assert set().union(*asked) == set(range(1000)) and max(map(len, asked)) <= 256
