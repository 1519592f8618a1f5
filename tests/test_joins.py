"""Joins that spread hot keys give the same rows as a plain left join."""

from __future__ import annotations

from formsight.operators.joins import spread_join


def test_equals_a_plain_left_join(spark):
    keys = [7] * 500 + [None] * 200 + list(range(300)) + [1000]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k long").repartition(6)
    lookup = spark.createDataFrame([(k, n) for k in range(0, 300) for n in range(k % 3)] + [(None, 9)], "k long, n long")
    expected = sorted(map(tuple, rows.join(lookup, "k", "left").select("id", "k", "n").collect()), key=str)
    for hot_keys in (1, 10, 5000):
        found = spread_join(rows, lookup, "k", hot_keys).select("id", "k", "n").collect()
        assert sorted(map(tuple, found), key=str) == expected


def test_hot_rows_are_not_shuffled(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 5, id) AS k")
    lookup = spark.range(3000).selectExpr("id AS k", "id * 2 AS n")
    joined = spread_join(rows, lookup, "k", 100)
    assert joined.where("k = 5").count() == 1000 + 1
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().toString()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, k long")
    lookup = spark.createDataFrame([], "k long, n long")
    assert spread_join(none, lookup, "k").count() == 0
    assert spread_join(spark.range(3).selectExpr("id", "id AS k"), lookup, "k").where("n IS NULL").count() == 3
