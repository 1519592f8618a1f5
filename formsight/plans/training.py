"""Training and tuning of dense classifiers on the numeric examples.

Valid examples are numbered by example_id once, stored sorted by that number,
and every candidate of the tuning grid reads its batches from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formsight.functions.baseline import ASSISTANTS
from formsight.operators import dense
from formsight.operators.dense import N_FEATURES, model_tables, valid_examples
from formsight.operators.ordinal import train_count, with_ordinal
from formsight.operators.survey import FEATURE_RATINGS
from formsight.operators.survey_classifier import SurveyClassifier
from formsight.operators.training import Candidate, train
from formsight.plans.schedules import schedule_table
from formsight.plans.survey_model import split_responses
from formsight.plans.uploads import uploaded_records
from formsight.runtime import collect_bounded, read_table, scratch_path, write_table
from formsight.sources.model_store import save_dense_models

TRAIN_FRACTION = 0.7
SEED = 42
HISTORY_SCHEMA = "candidate_id int, epoch int, learning_rate double, loss double"
UPDATE_SCHEMA = "candidate_id int, step bigint, epoch int, learning_rate double, batch_loss double"
# Softmax regression with every setting that has no default.
SOFTMAX_REGRESSION = ("n_hidden = 0 AND optimizer IS NOT NULL AND schedule IS NOT NULL AND initial_lr IS NOT NULL "
                      "AND n_epochs IS NOT NULL AND regularization IS NOT NULL")


def dense_candidates(spark: SparkSession, tables_dir: str, condition=None, per_update_of: int | None = None) -> list[Candidate]:
    """Dense rows of the tuning grid with their learning rates.

    There is a rate per epoch, or, with the number of training rows in
    ``per_update_of``, one per weight update.
    """
    grid = read_table(spark, tables_dir, "tuning_grid").filter(F.col("model_kind") == "dense")
    if condition is not None:
        grid = grid.filter(condition)
    specs = collect_bounded(grid, 10_000, "tuning candidates")
    if per_update_of is not None:
        # The schedule counts updates, so that many take the place of its epochs.
        size = F.coalesce("batch_size", F.lit(max(per_update_of, 1)))
        grid = grid.withColumn("n_epochs", (F.col("n_epochs") * F.ceil(F.lit(per_update_of) / size)).cast("int"))
    rates = collect_bounded(schedule_table(grid), 10_000_000, "learning rates")
    per_candidate: dict[int, dict[int, float]] = {}
    for r in rates:
        per_candidate.setdefault(r["candidate_id"], {})[r["epoch"]] = r["learning_rate"]
    out = []
    for r in sorted(specs, key=lambda r: r["candidate_id"]):
        by_epoch = per_candidate.get(r["candidate_id"], {})
        out.append(Candidate(
            candidate_id=int(r["candidate_id"]), optimizer=r["optimizer"],
            rates=[by_epoch[e] for e in sorted(by_epoch)],
            batch_size=r["batch_size"], regularization=float(r["regularization"] or 0.0),
            n_hidden=int(r["n_hidden"] or 0), hidden_size=r["hidden_size"],
            activation=r["activation"], per_update=per_update_of is not None))
    return out


def ordered_examples(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Valid examples with their position by example_id, stored sorted by it."""
    ordered = with_ordinal(valid_examples(read_table(spark, tables_dir, "examples")),
                           ["example_id"], "ordinal")
    return ordered.df.select("ordinal", "example_id", "features", "label"), ordered.n


def _train_and_write(spark: SparkSession, rows: DataFrame, n: int, candidates: list[Candidate],
                     out_dir: str | None, schema: str = HISTORY_SCHEMA, n_features: int = N_FEATURES):
    """Train, and write the models and their history under ``out_dir``; ``load_dense_models`` reads them."""
    history, models = train(rows, n, candidates, ASSISTANTS, n_features, SEED)
    out_dir = out_dir or scratch_path(spark, "training")
    save_dense_models(*model_tables(spark, models), out_dir)
    return write_table(spark.createDataFrame(history, schema), f"{out_dir}/history"), models


def train_with(spark: SparkSession, tables_dir: str, condition, out_dir: str | None = None) -> DataFrame:
    candidates = dense_candidates(spark, tables_dir, condition)
    if not candidates:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    rows, n = ordered_examples(spark, tables_dir)
    history, _ = _train_and_write(spark, rows, n, candidates, out_dir)
    return history


def _softmax_regression(optimizer: str):
    return (F.col("optimizer") == optimizer) & (F.col("n_hidden") == 0)


def train_sgd(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-epoch rate and loss of softmax regression trained with plain gradient steps."""
    return train_with(spark, tables_dir, _softmax_regression("sgd"), out_dir)


def train_momentum(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-epoch rate and loss of softmax regression trained with momentum."""
    return train_with(spark, tables_dir, _softmax_regression("momentum"), out_dir)


def train_adam(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-epoch rate and loss of softmax regression trained with Adam."""
    return train_with(spark, tables_dir, _softmax_regression("adam"), out_dir)


def train_rmsprop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-epoch rate and loss of softmax regression trained with RMSprop."""
    return train_with(spark, tables_dir, _softmax_regression("rmsprop"), out_dir)


def train_step_schedule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate and batch loss of every update of softmax regression whose rate changes with each one."""
    rows, n = ordered_examples(spark, tables_dir)
    candidates = dense_candidates(spark, tables_dir, F.expr(SOFTMAX_REGRESSION), per_update_of=n)
    if not candidates:
        return spark.createDataFrame([], UPDATE_SCHEMA)
    updates, _ = _train_and_write(spark, rows, n, candidates, out_dir, UPDATE_SCHEMA)
    return updates


def tune_survey_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> SurveyClassifier:
    """The softmax regression of the tuning grid that tells the assistants of held-out responses best.

    Candidates train on the leading 70% of the complete responses whose label is a known
    assistant; ties go to the earlier one, whose id is that of the model. All trained
    candidates and their per-epoch history are written under ``out_dir``.
    """
    split, options, _ = split_responses(read_table(spark, tables_dir, "responses"), None)
    candidates = dense_candidates(spark, tables_dir, F.expr(SOFTMAX_REGRESSION))
    if not candidates:
        raise ValueError("the tuning grid has no complete candidate for softmax regression")
    known = split.where((F.col("split") == "train") & F.col("label").isin(ASSISTANTS))
    ordered = with_ordinal(known.select("response_id", "features", "label"), ["response_id"], "ordinal")
    width = len(FEATURE_RATINGS) + sum(map(len, options.values()))
    _, models = _train_and_write(spark, ordered.df, ordered.n, candidates, out_dir, n_features=width)
    scores = dense.evaluate(split.where("split = 'test'"), models).orderBy(F.desc_nulls_last("accuracy"), "model_id")
    best = scores.first()["model_id"]
    return SurveyClassifier(next(m for m in models if m.model_id == best), options)


def train_survey_classifier(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Tune and train on the responses, save the best model under ``path``, load it and score the test uploads."""
    path = path or scratch_path(spark, "survey-classifier")
    tune_survey_classifier(spark, tables_dir, f"{path}/candidates").save(path)
    classifier = SurveyClassifier.load(spark.newSession(), path)
    keys = ["file_id", "record_no", "id"]
    return (classifier.predict(uploaded_records(spark, tables_dir, "test"), keys)
            .select(*keys, F.col("model_id").cast("int").alias("candidate_id"), "probability", "prediction")
            .orderBy("file_id", "record_no"))


def train_dense_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-epoch rate and loss of every dense candidate of the grid, hidden layers included."""
    return train_with(spark, tables_dir, None, out_dir)


def tune_dense_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation accuracy of every dense candidate trained on the first 70%; best one flagged."""
    candidates = dense_candidates(spark, tables_dir)
    schema = "candidate_id int, val_n bigint, val_accuracy double, best boolean"
    if not candidates:
        return spark.createDataFrame([], schema)
    rows, n = ordered_examples(spark, tables_dir)
    n_train = train_count(n, TRAIN_FRACTION)
    train_rows = rows.filter(F.col("ordinal") < n_train)
    validation = rows.filter(F.col("ordinal") >= n_train)
    _, models = _train_and_write(spark, train_rows, n_train, candidates, out_dir)
    scores = dense.evaluate(validation, models)
    # One row per candidate: a window over this tiny table is cheap.
    best_first = Window.orderBy(F.desc("val_accuracy"), "candidate_id")
    return (scores.select(F.col("model_id").cast("int").alias("candidate_id"),
                          F.col("n").alias("val_n"),
                          F.coalesce("accuracy", F.lit(0.0)).alias("val_accuracy"))
            .withColumn("best", F.row_number().over(best_first) == 1))
