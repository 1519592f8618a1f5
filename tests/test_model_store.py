"""Stored models survive a save that fails halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formsight.sources.model_store import load_version, save_version


def test_a_failed_save_leaves_the_earlier_model(spark, scratch):
    save_version(scratch, {"a": spark.range(3), "b": spark.range(5)}, {"k": 1})
    broken = spark.range(4).select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        save_version(scratch, {"a": spark.range(9), "b": broken}, {"k": 2})
    table, settings = load_version(spark, scratch)
    assert (table("a").count(), table("b").count(), settings) == (3, 5, {"k": 1})


def test_a_model_can_be_saved_over_the_one_it_came_from(spark, scratch):
    save_version(scratch, {"a": spark.range(3)})
    table, _ = load_version(spark, scratch)
    save_version(scratch, {"a": table("a").where("id > 0")})
    assert load_version(spark, scratch)[0]("a").count() == 2
