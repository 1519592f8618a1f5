"""Column functions on small made-up inputs, including odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from formsight.functions.activations import activate_array, softmax_array
from formsight.functions.baseline import random_label
from formsight.functions.missing import MISSING_TOKENS, null_if_missing
from formsight.functions.options import chosen_options
from formsight.functions.ratings import parse_rating
from formsight.functions.schedules import learning_rate
from formsight.operators.ordinal import train_count


def test_parse_rating(spark):
    values = ["3 - Sometimes", "10 - x", "007", "3.7", None, "", " 3", "-1", "Often 3", "٣ - x",
              "99999999999999999999 - huge"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_rating(F.col("v"))).collect()]
    assert got == [3, 10, 7, 3, None, None, None, None, None, None, None]


def test_missing_tokens_become_null(spark):
    values = MISSING_TOKENS + [" NA", "na", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()]
    assert got == [None] * len(MISSING_TOKENS) + [" NA", "na", "x", None]


def test_chosen_options(spark):
    values = [None, "", "math computations", "Writing or debugging code;Math computations",
              "No Math computations, Math computations"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(chosen_options(F.col("v"))).collect()]
    assert got == [[], [], [], ["Math computations", "Writing or debugging code"],
                   ["Math computations"]]


def test_random_label_known_value(spark):
    df = spark.createDataFrame([(7,)], "id bigint")
    assert df.select(random_label(F.col("id"))).first()[0] == "Gemini"


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 0), (10, 7), (90, 62), (170, 118)])
def test_train_count(n, expected):
    assert train_count(n) == expected


ACTIVATION_TABLE = {
    # z: sigmoid, relu, tanh, leaky_relu (alpha 0.01)
    -2.0: (0.119202922, 0.0, -0.964027580, -0.02),
    0.0: (0.5, 0.0, 0.0, 0.0),
    2.0: (0.880797078, 2.0, 0.964027580, 2.0),
}


@pytest.mark.parametrize("pos,kind", [(0, "sigmoid"), (1, "relu"), (2, "tanh"), (3, "leaky_relu")])
def test_activation_values(spark, pos, kind):
    zs = sorted(ACTIVATION_TABLE)
    df = spark.createDataFrame([(zs + [float("nan"), None, float("inf"), float("-inf")],)],
                               "s array<double>")
    got = df.select(activate_array(F.col("s"), kind)).first()[0]
    for z, value in zip(zs, got):
        assert value == pytest.approx(ACTIVATION_TABLE[z][pos], abs=1e-8)
    assert math.isnan(got[3]) and got[4] is None
    limits = {"sigmoid": (1.0, 0.0), "relu": (math.inf, 0.0), "tanh": (1.0, -1.0),
              "leaky_relu": (math.inf, -math.inf)}[kind]
    assert (got[5], got[6]) == limits


def test_softmax_cases(spark):
    rows = [([1.0, 2.0, 3.0],), ([1001.0, 1002.0, 1003.0],), (None,), ([],), ([1.0, None],),
            ([1.0, float("nan")],), ([float("-inf"), float("-inf")],), ([0.0, float("-inf")],),
            ([2.0, 2.0],)]
    df = spark.createDataFrame(rows, "s array<double>")
    got = [r[0] for r in df.select(softmax_array(F.col("s"))).collect()]
    expected = [0.090030573, 0.244728471, 0.665240956]
    assert got[0] == pytest.approx(expected, abs=1e-8)
    assert got[1] == pytest.approx(expected, abs=1e-8)
    assert got[2] is None and got[3] == [] and got[4] is None
    assert all(math.isnan(x) for x in got[5]) and all(math.isnan(x) for x in got[6])
    assert got[7] == [1.0, 0.0] and got[8] == [0.5, 0.5]


SCHEDULE_TABLE = {
    # schedule: rates at epochs 0, 3, 4, 5 with eta0 0.1, T 10, steps_drop 4, warmup 4
    "constant": (0.1, 0.1, 0.1, 0.1),
    "step": (0.1, 0.1, 0.05, 0.05),
    "exponential": (0.1, 0.0857375, 0.081450625, 0.077378094),
    "cosine": (0.1, 0.079389263, 0.065450850, 0.05),
    "polynomial": (0.1, 0.049, 0.036, 0.025),
    "warmup_cosine": (0.025, 0.1, 0.1, 0.093301270),
}


@pytest.mark.parametrize("schedule", sorted(SCHEDULE_TABLE))
def test_schedule_values(spark, schedule):
    df = spark.createDataFrame([(s,) for s in (0, 3, 4, 5)], "s int")
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")
    rate = learning_rate(F.col("s"), F.lit(10), F.lit(schedule), F.lit(0.1), null_d,
                         F.lit(4), null_d, null_d, F.lit(4))
    got = [r[0] for r in df.select(rate).collect()]
    assert got == pytest.approx(list(SCHEDULE_TABLE[schedule]), abs=1e-8)
    assert null_i is not None


def test_polynomial_start_ignores_end_rate(spark):
    rate = learning_rate(F.lit(0), F.lit(10), F.lit("polynomial"), F.lit(0.1), F.lit(None),
                         F.lit(None), F.lit(0.01), F.lit(None), F.lit(None))
    assert spark.range(1).select(rate).first()[0] == pytest.approx(0.1)
