"""Survey classification jobs: features, ordered split, k-nearest neighbours, evaluation.

The main job reads raw responses, drops incomplete rows, fits the option classes
on all complete rows, splits them 70/30 in submission-id order and reports how
well a 3-nearest-neighbour classifier recovers the rated assistant on the
training rows and on the held-out rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formsight.functions.baseline import random_label
from formsight.functions.text import TEXT_FIELDS, tokens
from formsight.operators.joins import spread_join
from formsight.operators.knn import (KnnModel, build_index, search, search_within, vote, vote_for_each_k,
                                     weighted_vote)
from formsight.operators.ordinal import ordered_split
from formsight.operators.survey import survey_examples
from formsight.operators.text_knn import nearest_texts, vectors
from formsight.runtime import array_literal, collect_bounded, freeze, read_table, scratch_path

DEFAULT_K = 3
TRAIN_FRACTION = 0.7


def split_responses(responses: DataFrame, k: int | None = DEFAULT_K, keep: list[str] | None = None):
    """Complete responses with features, split 70/30 by response_id; repeats are rows.

    With ``k`` set, fewer than k training rows is an error. Columns named in ``keep`` stay.
    """
    rows, classes = survey_examples(responses, keep=keep)
    split, n, n_train = ordered_split(rows, ["response_id"], TRAIN_FRACTION)
    if k is not None and n_train < k:
        raise ValueError(f"{n_train} training rows; at least k={k} are needed")
    return split, classes, n_train


def _split_examples(spark: SparkSession, tables_dir: str, k: int | None = DEFAULT_K):
    return split_responses(read_table(spark, tables_dir, "responses"), k)


def _scored(split: DataFrame, *columns: str, k: int = DEFAULT_K) -> DataFrame:
    """Prediction by the k nearest training rows, for every kind of split row.

    Rows equal in features, split, label and ``columns`` are one row with their
    number in ``rows``, so answers that many students gave do not pile up in a join.
    """
    train = split.filter(F.col("split") == "train")
    index = build_index(train, k, "response_id", "features", "label")
    votes = vote(search(index, split, "features", k), ["_qf"])
    kinds = split.groupBy("features", "split", "label", *columns).agg(F.count("*").alias("rows"))
    return kinds.join(votes.withColumnRenamed("_qf", "features"), "features")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature vector per complete response: two ratings, then task-option flags."""
    rows, _ = survey_examples(read_table(spark, tables_dir, "responses"))
    return rows.dropDuplicates(["response_id"]).select("response_id", "features", "label")


def ordered_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test assignment of complete responses: first 70% by response_id train."""
    split, _, _ = _split_examples(spark, tables_dir, None)
    return split.select("response_id", "split")


def knn_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 nearest training responses of every complete response, with distances."""
    split, _, _ = _split_examples(spark, tables_dir)
    train = split.filter(F.col("split") == "train")
    index = build_index(train, DEFAULT_K, "response_id", "features", "label")
    neighbours = freeze(search(index, split, "features", DEFAULT_K).withColumnRenamed("_qf", "features"))
    return (spread_join(split, neighbours, "features")
            .select("response_id", "split", F.col("rank").cast("int").alias("rank"),
                    F.col("_tid").alias("neighbour_id"), "sq_distance",
                    F.col("_tl").alias("neighbour_label")))


def _accuracy_by_split(scored: DataFrame) -> DataFrame:
    correct = (F.col("prediction") == F.col("label")).cast("long") * F.col("rows")
    return (scored.groupBy("split")
            .agg(F.sum("rows").alias("n"), F.sum(correct).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def split_accuracy(split: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Accuracy per split of k-nearest-neighbour classification of rows that ``split_responses`` gives."""
    return _accuracy_by_split(_scored(split, k=k)).select("split", "n", "correct", "accuracy")


def knn_accuracy(responses: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Train and test accuracy of k-nearest-neighbour classification of raw responses."""
    split, _, _ = split_responses(responses, k)
    return split_accuracy(split, k)


def knn_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test accuracy of 3-nearest-neighbour classification of the stored responses."""
    return knn_accuracy(read_table(spark, tables_dir, "responses"))


def text_feature_knn(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Accuracy per split when the counts of all free-text words join the features."""
    split, _, _ = split_responses(read_table(spark, tables_dir, "responses"), k, TEXT_FIELDS)
    words = F.concat(*[tokens(F.col(field)) for field in TEXT_FIELDS])
    rows = freeze(vectors(split.withColumn("words", words), "features", "words").drop(*TEXT_FIELDS))
    train = rows.where("split = 'train'").withColumnRenamed("response_id", "id")
    votes = vote(nearest_texts(train, rows, k), ["vector"], "neighbour_label")
    kinds = rows.groupBy("vector", "split", "label").agg(F.count("*").alias("rows"))
    return _accuracy_by_split(kinds.join(votes, "vector")).select("split", "n", "correct", "accuracy")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split, true label and predicted label of the 3-nearest-neighbour baseline."""
    split, _, _ = _split_examples(spark, tables_dir)
    return (_scored(split).groupBy("split", "label", "prediction")
            .agg(F.sum("rows").alias("n")))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per label and split of the 3-nearest-neighbour baseline."""
    split, _, _ = _split_examples(spark, tables_dir)
    scored = _scored(split)
    rows, none = F.col("rows"), F.lit(0).cast("long")
    hit = (F.col("label") == F.col("prediction")).cast("long") * rows
    roles = F.array(
        F.struct(F.col("label").alias("class"), rows.alias("s"), none.alias("p"), hit.alias("t")),
        F.struct(F.col("prediction").alias("class"), none.alias("s"), rows.alias("p"), none.alias("t")))
    counts = (scored.select("split", F.explode(roles).alias("r"))
              .groupBy("split", F.col("r.class").alias("class"))
              .agg(F.sum("r.s").alias("support"), F.sum("r.p").alias("predicted"),
                   F.sum("r.t").alias("true_pos")))
    precision = F.when(F.col("predicted") > 0, F.col("true_pos") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("true_pos") / F.col("support"))
    p, r = F.col("precision"), F.col("recall")
    f1 = (F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
          .when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)))
    return (counts.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", f1)
            .select("split", "class", "support", "predicted", "true_pos",
                    "precision", "recall", "f1"))


def random_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded uniform random assistant for every distinct response."""
    ids = read_table(spark, tables_dir, "responses").select("response_id").distinct()
    return ids.select("response_id", random_label(F.col("response_id")).alias("prediction"))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-nearest-neighbour accuracy next to random-baseline accuracy on the same rows."""
    split, _, _ = _split_examples(spark, tables_dir)
    scored = _scored(split.withColumn("random_prediction", random_label(F.col("response_id"))), "random_prediction")
    knn_hit = (F.col("prediction") == F.col("label")).cast("long") * F.col("rows")
    random_hit = (F.col("random_prediction") == F.col("label")).cast("long") * F.col("rows")
    return (scored.groupBy("split")
            .agg(F.sum("rows").alias("n"), F.sum(knn_hit).alias("knn_correct"),
                 F.sum(random_hit).alias("random_correct"))
            .select("split", "n", "knn_correct",
                    (F.col("knn_correct") / F.col("n")).alias("knn_accuracy"),
                    "random_correct",
                    (F.col("random_correct") / F.col("n")).alias("random_accuracy")))


def knn_distance_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of votes weighted by inverse distance next to that of plain votes, per split."""
    split, _, _ = _split_examples(spark, tables_dir)
    index = build_index(split.filter(F.col("split") == "train"), DEFAULT_K, "response_id", "features", "label")
    found = freeze(search(index, split, "features", DEFAULT_K))
    votes = (vote(found, ["_qf"]).withColumnRenamed("prediction", "plain")
             .join(weighted_vote(found, ["_qf"]).withColumnRenamed("prediction", "weighted"), "_qf")
             .withColumnRenamed("_qf", "features"))
    kinds = split.groupBy("features", "split", "label").agg(F.count("*").alias("rows"))

    def correct(prediction: str):
        return F.sum((F.col(prediction) == F.col("label")).cast("long") * F.col("rows"))
    return (kinds.join(votes, "features").groupBy("split")
            .agg(F.sum("rows").alias("n"), correct("plain").alias("plain_correct"),
                 correct("weighted").alias("weighted_correct"))
            .select("split", "n", "plain_correct", (F.col("plain_correct") / F.col("n")).alias("plain_accuracy"),
                    "weighted_correct", (F.col("weighted_correct") / F.col("n")).alias("weighted_accuracy")))


def tune_knn_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of every k of the tuning grid; the best one is flagged."""
    grid = read_table(spark, tables_dir, "tuning_grid")
    candidates = collect_bounded(grid.filter(F.col("model_kind") == "knn")
                                 .select("candidate_id", "k"), 10_000, "knn candidates")
    ks = sorted({int(r["k"]) for r in candidates})
    if not ks:
        return spark.createDataFrame([], "candidate_id int, k int, n bigint, correct bigint, "
                                         "accuracy double, best boolean")
    split, _, _ = _split_examples(spark, tables_dir, max(ks))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    index = build_index(train, max(ks), "response_id", "features", "label")
    votes = vote_for_each_k(search(index, test, "features", max(ks)), ks)
    kinds = test.groupBy("features", "label").agg(F.count("*").alias("rows"))
    hits = (kinds.join(votes.withColumnRenamed("_qf", "features"), "features")
            .groupBy("k").agg(F.sum((F.col("prediction") == F.col("label")).cast("long") * F.col("rows"))
                              .alias("correct")))
    n_test = test.count()
    per_k = (spark.createDataFrame([(int(r["candidate_id"]), int(r["k"])) for r in candidates],
                                   "candidate_id int, k int")
             .join(hits, "k", "left")
             .select("candidate_id", "k", F.lit(n_test).cast("long").alias("n"),
                     F.coalesce("correct", F.lit(0)).cast("long").alias("correct")))
    per_k = per_k.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("n")))
    # The candidate table is tiny (one row per grid entry), so one window over it is cheap.
    best_first = Window.orderBy(F.desc("accuracy"), "candidate_id")
    return (per_k.withColumn("best", F.row_number().over(best_first) == 1)
            .select("candidate_id", "k", "n", "correct", "accuracy", "best"))


def _week(at: str):
    """Weeks since the Monday before 1970-01-01, each from Monday 00:00 UTC, whatever the session's time zone."""
    return F.floor((F.floor(F.unix_micros(at) / 86_400_000_000) + 3) / 7)


def backtest_by_week(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Accuracy of each week's responses when only those received before that week are known."""
    times = ["submitted_at", "received_at"]
    rows, _ = survey_examples(read_table(spark, tables_dir, "responses"), keep=times)
    rows = freeze(rows.withColumn("week", _week("submitted_at")).withColumn("arrived", _week("received_at")).drop(*times))
    # A term has few weeks, so their counts fit the driver at any number of responses.
    arrived = dict(map(tuple, collect_bounded(rows.groupBy("arrived").count(), 100_000, "weeks")))
    weeks = sorted(r["week"] for r in collect_bounded(rows.select("week").distinct(), 100_000, "weeks"))
    known = {week: sum(n for at, n in arrived.items() if at < week) for week in weeks}
    # Of equal answers that arrive in the same week, those after the first k are never needed.
    same = F.row_number().over(Window.partitionBy("features", "arrived").orderBy("response_id"))
    first = rows.drop("week").withColumn("same", same).where(F.col("same") <= k)
    usable = array_literal([week for week in weeks if known[week] >= k], "long")
    train = first.withColumn("week", F.explode(F.filter(usable, lambda week: week > F.col("arrived"))))
    votes = vote(search_within(train, rows.where(F.array_contains(usable, F.col("week"))), "week", k,
                               "response_id", "features", "label"), ["week", "_qf"]).withColumnRenamed("_qf", "features")
    kinds = rows.groupBy("week", "features", "label").agg(F.count("*").alias("rows"))
    hits = F.when(F.col("prediction").isNotNull(), F.when(F.col("prediction") == F.col("label"), F.col("rows")).otherwise(0))
    counts = spark.createDataFrame(list(known.items()), "week long, n_known long")
    return (kinds.join(votes, ["week", "features"], "left").groupBy("week")
            .agg(F.sum("rows").alias("n"), F.sum(hits).alias("correct")).join(F.broadcast(counts), "week")
            .select(F.expr("date_add(DATE'1970-01-01', CAST(week * 7 - 3 AS INT))").alias("week_start"),
                    "n_known", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy")))


def fit_knn_model(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K):
    """The baseline's model: its training rows, k and the fitted option classes."""
    split, classes, _ = _split_examples(spark, tables_dir, k)
    train = split.filter(F.col("split") == "train").select("response_id", "features", "label")
    model = KnnModel(train, k, "response_id", "features", "label", {"classes": classes})
    return model, split


def save_load_knn_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the baseline model, load it in a new session and classify the test rows."""
    model, split = fit_knn_model(spark, tables_dir)
    path = path or scratch_path(spark, "knn-model")
    model.save(path)
    loaded = KnnModel.load(spark.newSession(), path)
    test = split.filter(F.col("split") == "test").select("response_id", "features")
    return loaded.predict(test).select("response_id", "prediction")
