"""Learning rate per epoch of every tuning candidate, as training applies it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.schedules import learning_rate
from formsight.runtime import read_table


def schedule_table(grid: DataFrame) -> DataFrame:
    """``(candidate_id, epoch, learning_rate)`` for every epoch 0..n_epochs-1 of each row."""
    epochs = F.when(F.col("n_epochs") > 0, F.sequence(F.lit(0), F.col("n_epochs") - 1))
    per_epoch = grid.withColumn("epoch", F.explode(epochs))
    rate = learning_rate(F.col("epoch"), F.col("n_epochs"), F.col("schedule"), F.col("initial_lr"),
                         F.col("decay_factor"), F.col("steps_drop"), F.col("end_lr"),
                         F.col("power"), F.col("warmup_steps"))
    return per_epoch.select(F.col("candidate_id").cast("int"), F.col("epoch").cast("int"),
                            rate.alias("learning_rate"))


def rates_for(spark: SparkSession, tables_dir: str, schedule: str) -> DataFrame:
    grid = read_table(spark, tables_dir, "tuning_grid").filter(F.col("schedule") == schedule)
    return schedule_table(grid)


def lr_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_for(spark, tables_dir, "constant")


def lr_step_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_for(spark, tables_dir, "step")


def lr_exponential_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_for(spark, tables_dir, "exponential")


def lr_cosine_annealing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_for(spark, tables_dir, "cosine")


def lr_polynomial_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_for(spark, tables_dir, "polynomial")


def lr_warmup_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_for(spark, tables_dir, "warmup_cosine")
