"""Global positions without one-task windows: gaps, order, skew and repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from formsight.operators.ordinal import ordered_split, with_ordinal


def test_positions_are_gap_free_and_ordered_with_a_hot_key(spark):
    rows = [(5, "hot")] * 300 + [(i, f"r{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(7)
    ordered = with_ordinal(df, ["k"], "pos")
    got = ordered.df.orderBy("pos").collect()
    assert ordered.n == 900
    assert [r["pos"] for r in got] == list(range(900))
    keys = [r["k"] for r in got]
    assert keys == sorted(keys)


def test_descending_order_and_repartitioning_do_not_change_positions(spark):
    rows = [(i % 17, f"t{i:03d}") for i in range(200)]
    a = spark.createDataFrame(rows, "freq bigint, token string")
    b = a.repartition(13)
    order = [F.col("freq").desc(), F.col("token").asc()]
    pa = {r["token"]: r["pos"] for r in with_ordinal(a, order, "pos").df.collect()}
    pb = {r["token"]: r["pos"] for r in with_ordinal(b, order, "pos").df.collect()}
    assert pa == pb
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [t for _, t in expected] == sorted(pa, key=pa.get)


def test_split_counts_and_boundary(spark):
    df = spark.createDataFrame([(i // 3,) for i in range(90)], "id bigint")
    split, n, n_train = ordered_split(df, ["id"])
    assert (n, n_train) == (90, 62)
    rows = split.collect()
    train = [r["id"] for r in rows if r["split"] == "train"]
    test = [r["id"] for r in rows if r["split"] == "test"]
    assert len(train) == 62 and len(test) == 28 and max(train) <= min(test)
