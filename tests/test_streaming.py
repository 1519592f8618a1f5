"""Streaming jobs survive restarts and end where the batch jobs end."""

from __future__ import annotations

from pyspark.sql import functions as F

from formsight.functions.baseline import random_label
from formsight.plans.survey_text import vocabulary
from formsight.streaming import jobs


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_score_responses_restart_keeps_one_row_per_key(spark, scratch, data_dir):
    responses = spark.read.parquet(f"{data_dir}/odd/responses.parquet")
    source = f"{scratch}/in"
    first, second = responses.randomSplit([0.5, 0.5], seed=1)
    _land(first, source, "part1")
    jobs.score_responses_stream(spark, source, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _land(second, source, "part2")
    _land(first.limit(50), source, "part3")  # copies arriving again after the restart
    jobs.score_responses_stream(spark, source, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    expected = responses.select("response_id").distinct().select(
        "response_id", random_label(F.col("response_id")).alias("prediction"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_vocab_counts_restart(spark, scratch, data_dir):
    responses = spark.read.parquet(f"{data_dir}/sf0.001/responses.parquet")
    source = f"{scratch}/in"
    first, second = responses.randomSplit([0.6, 0.4], seed=2)
    _land(first, source, "part1")
    jobs.vocab_counts_stream(spark, source, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _land(second, source, "part2")
    jobs.vocab_counts_stream(spark, source, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = jobs.current_vocabulary(spark, f"{scratch}/out")
    expected = vocabulary(responses)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_streams_read_a_table_stored_as_a_folder(spark, scratch, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/responses.parquet")
    table.repartition(3).write.parquet(f"{scratch}/responses.parquet")
    for folder in (scratch, f"{data_dir}/sf0.001"):
        got = jobs.stream_score_responses(spark, folder)
        assert got.count() == table.select("response_id").distinct().count()
