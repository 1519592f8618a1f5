"""Dense softmax classifiers: scoring, loss and gradients over a table of examples.

A model is small (its weights fit in a task's memory), the examples are not.
Each task turns its Arrow batches into a feature matrix and runs the forward
pass (and back-propagation) with NumPy for every model; only per-model sums
leave the task, and Spark adds them up per parameter. Weights come from a
``(model_id, layer, i, j, value)`` table, where ``i = -1`` is the bias.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formsight.functions.baseline import ASSISTANTS
from formsight.runtime import collect_bounded, ship_package

# Largest number of weights brought to the Spark driver when loading models.
MAX_MODEL_PARAMETERS = 20_000_000
DEFAULT_LEAKY_ALPHA = 0.01
N_FEATURES = 12
# Rows whose layers are computed together, few enough for a processor's cache.
ROWS_AT_ONCE = 2048
MODEL_SCHEMA = ("model_id bigint, n_features int, n_hidden int, hidden_size int, activation string, "
                "leaky_alpha double, regularization double, classes array<string>")
WEIGHT_SCHEMA = "model_id bigint, layer int, i int, j int, value double"


@dataclass
class DenseModel:
    """A dense network: ``n_hidden`` activated layers, then softmax over ``classes``."""
    model_id: int
    n_features: int
    activation: str | None
    leaky_alpha: float
    regularization: float
    classes: list
    layers: list = field(default_factory=list)  # [(W in x out, b out)]

    @property
    def n_hidden(self) -> int:
        return len(self.layers) - 1

    def penalty(self) -> float:
        """(λ/2) · sum of squared weights, biases excluded."""
        return 0.5 * self.regularization * sum(float(np.sum(w * w)) for w, _ in self.layers)

    def copy(self) -> "DenseModel":
        return DenseModel(self.model_id, self.n_features, self.activation, self.leaky_alpha,
                          self.regularization, list(self.classes),
                          [(w.copy(), b.copy()) for w, b in self.layers])

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in self.layers])

    def set_flat(self, values: np.ndarray) -> None:
        at = 0
        for n, (w, b) in enumerate(self.layers):
            size = w.size
            w = values[at:at + size].reshape(w.shape)
            at += size
            b = values[at:at + b.size].copy()
            at += b.size
            self.layers[n] = (w.copy(), b)

    def weight_rows(self) -> list[tuple]:
        """``(model_id, layer, i, j, value)`` rows in the stored layout."""
        rows = []
        for layer, (w, b) in enumerate(self.layers):
            for j in range(w.shape[1]):
                rows.append((self.model_id, layer, -1, j, float(b[j])))
                for i in range(w.shape[0]):
                    rows.append((self.model_id, layer, i, j, float(w[i, j])))
        return rows


def load_models(models: DataFrame, weights: DataFrame) -> list[DenseModel]:
    """Bring stored models to the driver; refuses tables beyond a fixed parameter budget."""
    specs = collect_bounded(models, 100_000, "models")
    ids = [int(r["model_id"]) for r in specs]
    table = weights.filter(F.col("model_id").isin(ids)).select("model_id", "layer", "i", "j", "value")
    n = table.count()
    if n > MAX_MODEL_PARAMETERS:
        raise ValueError(f"{n} weights exceed the budget of {MAX_MODEL_PARAMETERS}")
    pdf = table.toPandas()
    out = []
    for r in specs:
        mid = int(r["model_id"])
        w = pdf[pdf.model_id == mid]
        n_hidden = int(r["n_hidden"])
        width_in = int(r["n_features"])
        layers = []
        for layer in range(n_hidden + 1):
            rows = w[w.layer == layer]
            width_out = int(rows.j.max()) + 1 if len(rows) else 0
            W = np.zeros((width_in, width_out))
            b = np.zeros(width_out)
            kernel = rows[rows.i >= 0]
            W[kernel.i.to_numpy(), kernel.j.to_numpy()] = kernel.value.to_numpy()
            bias = rows[rows.i < 0]
            b[bias.j.to_numpy()] = bias.value.to_numpy()
            layers.append((W, b))
            width_in = width_out
        alpha = r["leaky_alpha"] if r["leaky_alpha"] is not None else DEFAULT_LEAKY_ALPHA
        out.append(DenseModel(mid, int(r["n_features"]), r["activation"], float(alpha),
                              float(r["regularization"] or 0.0), list(r["classes"]), layers))
    return out


def model_tables(spark: SparkSession, models: list[DenseModel]) -> tuple[DataFrame, DataFrame]:
    """Settings and weights of models as tables, in the layout that ``load_models`` reads."""
    settings = [(m.model_id, m.n_features, m.n_hidden, m.layers[0][0].shape[1] if m.n_hidden else None, m.activation,
                 m.leaky_alpha, m.regularization, m.classes) for m in models]
    return (spark.createDataFrame(settings, MODEL_SCHEMA),
            spark.createDataFrame([w for m in models for w in m.weight_rows()], WEIGHT_SCHEMA))


# ---------------------------------------------------------------- NumPy kernels

def _act(kind: str, a: np.ndarray, alpha: float) -> np.ndarray:
    if kind == "sigmoid":
        return 1.0 / (1.0 + np.exp(-a))
    if kind == "relu":
        return np.fmax(a, 0.0)
    if kind == "tanh":
        return np.tanh(a)
    if kind == "leaky_relu":
        return np.where(a > 0, a, alpha * a)
    raise ValueError(f"unknown activation {kind!r}")


def _act_grad(kind: str, h: np.ndarray, a: np.ndarray, alpha: float) -> np.ndarray:
    """Slope at the pre-activations ``a``, whose activations are ``h``."""
    if kind == "sigmoid":
        return h * (1.0 - h)
    if kind == "relu":
        return a > 0
    if kind == "tanh":
        return 1.0 - h * h
    if kind == "leaky_relu":
        return np.where(a > 0, 1.0, alpha)
    raise ValueError(f"unknown activation {kind!r}")


def forward(model: DenseModel, x: np.ndarray) -> tuple[list, list, np.ndarray]:
    """Inputs of every layer, pre-activations and the class scores z."""
    inputs, pre = [], []
    h = x
    for n, (w, b) in enumerate(model.layers):
        inputs.append(h)
        a = h @ w + b
        pre.append(a)
        h = _act(model.activation, a, model.leaky_alpha) if n < model.n_hidden else a
    return inputs, pre, h


def log_softmax(z: np.ndarray) -> np.ndarray:
    # One class after the other: there are few classes and many rows.
    by_class = np.ascontiguousarray(z.T)
    shifted = by_class - by_class.max(axis=0)
    return np.ascontiguousarray((shifted - np.log(np.exp(shifted).sum(axis=0))).T)


def probabilities(model: DenseModel, x: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(forward(model, x)[2]))


def gradient_sums(model: DenseModel, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Summed cross-entropy gradient (flat, in ``DenseModel.flat`` order) and summed loss."""
    parts = [_gradient_sums(model, x[at:at + ROWS_AT_ONCE], y[at:at + ROWS_AT_ONCE])
             for at in range(0, max(len(y), 1), ROWS_AT_ONCE)]
    return sum(grad for grad, _ in parts), sum(loss for _, loss in parts)


def _gradient_sums(model: DenseModel, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    inputs, pre, z = forward(model, x)
    # One class after the other, as in log_softmax.
    by_class = np.ascontiguousarray(z.T)
    by_class -= by_class.max(axis=0)
    rows = np.arange(len(y))
    own = by_class[y, rows]
    np.exp(by_class, out=by_class)
    total = by_class.sum(axis=0)
    loss = float((np.log(total) - own).sum())
    by_class /= total
    by_class[y, rows] -= 1.0
    delta = np.ascontiguousarray(by_class.T)
    grads = [None] * len(model.layers)
    for n in range(len(model.layers) - 1, -1, -1):
        w, _ = model.layers[n]
        grads[n] = (inputs[n].T @ delta, delta.sum(axis=0))
        if n > 0:
            delta = delta @ w.T
            delta *= _act_grad(model.activation, inputs[n], pre[n - 1], model.leaky_alpha)
    flat = np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in grads])
    return flat, loss


# ------------------------------------------------------------ Arrow plumbing

def feature_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<double> column that hold exactly ``width`` non-null, non-NaN
    numbers, as a matrix, plus the boolean mask of those rows."""
    n = len(column)
    if n == 0:
        return np.zeros((0, width)), np.zeros(0, dtype=bool)
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(column)
    if (lengths == width).all() and not values.null_count:
        numbers = values.to_numpy(zero_copy_only=False).astype(float, copy=False)
        if not np.isnan(numbers).any():
            return numbers.reshape(-1, width), np.ones(n, dtype=bool)
    parents = pc.list_parent_indices(column).to_numpy(zero_copy_only=False)
    numbers = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).astype(float)
    bad = np.bincount(parents[np.isnan(numbers)], minlength=n) > 0 if len(numbers) else np.zeros(n, bool)
    valid = (lengths == width) & ~bad
    keep = valid[parents] if len(parents) else np.zeros(0, dtype=bool)
    return numbers[keep].reshape(-1, width), valid


def label_codes(column: pa.Array, classes: list) -> np.ndarray:
    """Position of each label in ``classes`` (exact match), -1 when absent or null."""
    codes = pc.index_in(column, value_set=pa.array(classes, pa.string()))
    return pc.fill_null(codes, -1).to_numpy(zero_copy_only=False).astype(np.int64)


def valid_example_reason(features: F.Column, label: F.Column,
                         width: int = N_FEATURES, classes: list = ASSISTANTS) -> F.Column:
    """Why an example cannot be used for training, or null when it can."""
    return (F.when(features.isNull(), "null_features")
            .when(F.size(features) != width, "wrong_length")
            .when(F.exists(features, lambda x: x.isNull()), "null_element")
            .when(F.exists(features, lambda x: F.isnan(x)), "nan_element")
            .when(label.isNull() | ~label.isin(classes), "bad_label"))


def valid_examples(examples: DataFrame) -> DataFrame:
    """Examples that training and neighbour search can use."""
    return examples.filter(valid_example_reason(F.col("features"), F.col("label")).isNull())


# ------------------------------------------------------------------ Spark jobs

def predict_proba(examples: DataFrame, models: list[DenseModel], keys: list[str] | None = None) -> DataFrame:
    """Class probabilities and predicted class of every example under every model.

    Examples whose features are not exactly ``n_features`` usable numbers get nulls.
    ``keys`` are the columns that name an example, ``example_id`` if not given.
    """
    keys = keys or ["example_id"]

    def score(batches):
        for batch in batches:
            ids = [batch.column(key) for key in keys]
            for m in models:
                x, valid = feature_matrix(batch.column("features"), m.n_features)
                k = len(m.classes)
                p = probabilities(m, x) if len(x) else np.zeros((0, k))
                offsets = np.concatenate([[0], np.cumsum(np.where(valid, k, 0))]).astype(np.int32)
                probs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(p.ravel(), pa.float64()),
                                                 mask=pa.array(~valid))
                preds = np.full(len(valid), None, dtype=object)
                if len(p):
                    preds[valid] = np.asarray(m.classes, dtype=object)[p.argmax(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(valid), m.model_id), pa.int64()), *ids, probs,
                     pa.array(preds, pa.string())],
                    names=["model_id", *keys, "probability", "prediction"])

    ship_package(examples.sparkSession)
    schema = T.StructType([T.StructField("model_id", T.LongType()), *(examples.schema[key] for key in keys),
                           T.StructField("probability", T.ArrayType(T.DoubleType())),
                           T.StructField("prediction", T.StringType())])
    return examples.select(*keys, "features").mapInArrow(score, schema)


def evaluate(examples: DataFrame, models: list[DenseModel]) -> DataFrame:
    """Per model: valid labelled rows, mean regularised cross-entropy and accuracy."""
    def partial(batches):
        for batch in batches:
            out = []
            for m in models:
                x, valid = feature_matrix(batch.column("features"), m.n_features)
                y = label_codes(batch.column("label"), m.classes)[valid]
                keep = y >= 0
                x, y = x[keep], y[keep]
                if len(y) == 0:
                    continue
                logp = log_softmax(forward(m, x)[2])
                loss = float(-logp[np.arange(len(y)), y].sum())
                correct = int((logp.argmax(axis=1) == y).sum())
                out.append((m.model_id, len(y), loss, correct))
            if out:
                cols = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()),
                     pa.array(cols[2], pa.float64()), pa.array(cols[3], pa.int64())],
                    names=["model_id", "n", "loss_sum", "correct"])

    spark = examples.sparkSession
    ship_package(spark)
    sums = (examples.select("features", "label")
            .mapInArrow(partial, "model_id bigint, n bigint, loss_sum double, correct bigint")
            .groupBy("model_id").agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"),
                                     F.sum("correct").alias("correct")))
    penalties = spark.createDataFrame([(m.model_id, m.penalty()) for m in models],
                                      "model_id bigint, penalty double")
    return (penalties.join(sums, "model_id", "left")
            .select("model_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    (F.col("loss_sum") / F.col("n") + F.col("penalty")).alias("loss"),
                    (F.col("correct") / F.col("n")).alias("accuracy")))


def gradient_table(examples: DataFrame, models: list[DenseModel]) -> DataFrame:
    """Gradient of mean cross-entropy plus the L2 penalty for every weight of every model.

    Rows ``(model_id, layer, i, j, gradient)``; biases (``i = -1``) carry no penalty.
    """
    layouts = {m.model_id: _layout(m) for m in models}

    def partial(batches):
        for batch in batches:
            for m in models:
                x, valid = feature_matrix(batch.column("features"), m.n_features)
                y = label_codes(batch.column("label"), m.classes)[valid]
                keep = y >= 0
                if not keep.any():
                    continue
                flat, _ = gradient_sums(m, x[keep], y[keep])
                layer, i, j = layouts[m.model_id]
                size = len(flat) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, m.model_id), pa.int64()),
                     pa.array(np.append(layer, -2), pa.int32()), pa.array(np.append(i, -2), pa.int32()),
                     pa.array(np.append(j, -2), pa.int32()),
                     pa.array(np.append(flat, float(keep.sum())), pa.float64())],
                    names=["model_id", "layer", "i", "j", "value"])

    spark = examples.sparkSession
    ship_package(spark)
    sums = (examples.select("features", "label")
            .mapInArrow(partial, "model_id bigint, layer int, i int, j int, value double")
            .groupBy("model_id", "layer", "i", "j").agg(F.sum("value").alias("total")))
    counts = sums.filter(F.col("layer") == -2).select("model_id", F.col("total").alias("n"))
    params = spark.createDataFrame(
        [(mid, layer, i, j, value, m.regularization)
         for m in models for (mid, layer, i, j, value) in m.weight_rows()],
        "model_id bigint, layer int, i int, j int, value double, regularization double")
    penalty = F.when(F.col("i") >= 0, F.col("regularization") * F.col("value")).otherwise(0.0)
    return (params.join(sums.filter(F.col("layer") >= 0), ["model_id", "layer", "i", "j"], "left")
            .join(counts, "model_id", "left")
            .select("model_id", "layer", "i", "j",
                    (F.coalesce(F.col("total") / F.col("n"), F.lit(0.0)) + penalty).alias("gradient")))


def _layout(m: DenseModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(layer, i, j) of each position of ``DenseModel.flat``."""
    layer, ii, jj = [], [], []
    for n, (w, b) in enumerate(m.layers):
        gi, gj = np.meshgrid(np.arange(w.shape[0]), np.arange(w.shape[1]), indexing="ij")
        layer += [n] * (w.size + b.size)
        ii += list(gi.ravel()) + [-1] * b.size
        jj += list(gj.ravel()) + list(range(b.size))
    return np.array(layer), np.array(ii), np.array(jj)
