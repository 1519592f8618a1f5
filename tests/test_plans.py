"""Physical plans: pruning reaches the scan, hot paths stay in the JVM, no global windows."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formsight.operators.survey import survey_examples
from formsight.plans import scores, survey_model, survey_text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_preparation_runs_without_python(spark, data_dir):
    rows, _ = survey_examples(spark.read.parquet(os.path.join(data_dir, "sf0.001", "responses.parquet")))
    plan = _plan(rows)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    plan = _plan(survey_model.random_baseline(spark, tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "response_id:bigint" for s in schemas)
    plan = _plan(scores.softmax(spark, tables))
    assert all("model_id" not in s for s in re.findall(r"ReadSchema: struct<(.*?)>\]?", plan))


def test_top_k_window_is_limited_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    ranked = (df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v")))
              .filter(F.col("r") <= 3))
    assert "WindowGroupLimit" in _plan(ranked)


def test_encoded_tokens_are_shuffled_as_plain_numbers(spark, data_dir):
    plan = _plan(survey_text.encode_text_tokens(spark, os.path.join(data_dir, "sf0.001")))
    collected = re.findall(r"collect_list\(.*", plan)
    assert collected and not any("struct" in line for line in collected)
