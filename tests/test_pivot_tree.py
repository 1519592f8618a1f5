"""The pivot tree: bounded leaves, k rows for every query, and close agreement with the exact search."""

from __future__ import annotations

import numpy as np
import pytest

from formsight.operators.knn import build_index, search, vote
from formsight.operators.pivot_tree import build_tree, search_tree


def _tables(spark, n, copies=0):
    rnd = np.random.default_rng(3)
    train = [(i, rnd.normal(size=4).tolist(), "ab"[i % 2]) for i in range(n)]
    train += [(n + i, [0.5] * 4, "a") for i in range(copies)]
    queries = [(i, rnd.normal(size=4).tolist()) for i in range(60)] + [(60, [0.5] * 4)]
    return (spark.createDataFrame(train, "id bigint, f array<double>, label string").repartition(5),
            spark.createDataFrame(queries, "qid bigint, f array<double>"))


@pytest.mark.parametrize("n", [400, 4000])
def test_every_query_gets_k_rows_from_leaves_of_bounded_size(spark, n):
    train, queries = _tables(spark, n, copies=n)
    tree = build_tree(train, 3, "id", "f", "label", leaf_rows=20)
    # Equal vectors keep three rows, so the copies cannot fill a leaf.
    assert tree.rows.count() == n + 3 and tree.rows.groupBy("node").count().agg({"count": "max"}).first()[0] <= 20
    found = search_tree(tree, queries, "f", leaves=4).groupBy("_qf").count().collect()
    assert len(found) == 61 and all(r["count"] == 3 for r in found)


def test_all_leaves_give_the_exact_result(spark):
    train, queries = _tables(spark, 400)
    tree = build_tree(train, 3, "id", "f", "label", leaf_rows=50)
    exact = {tuple(r["_qf"]): r["prediction"]
             for r in vote(search(build_index(train, 3, "id", "f", "label"), queries, "f", 3), ["_qf"]).collect()}
    near = {tuple(r["_qf"]): r["prediction"] for r in vote(search_tree(tree, queries, "f", leaves=1000), ["_qf"]).collect()}
    assert near == exact


def test_a_table_smaller_than_a_leaf(spark):
    train, queries = _tables(spark, 5)
    assert search_tree(build_tree(train, 3, "id", "f", "label"), queries, "f").count() == 3 * 61
