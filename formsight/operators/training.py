"""Mini-batch training of dense softmax classifiers on executors.

Every candidate (settings of a tuning grid) trains by itself, and their Spark jobs run
side by side. A large batch is one job: every task returns its gradient sums, and the Spark
driver adds them up and applies the update rule to the weights; all of these are
model-sized. Small batches depend on each other and are too little work for a job each,
so one task makes the updates of a bounded run of them and hands on the weights and
the state of the update rule. The losses after many epochs are summed in one pass over all
rows; where an epoch is a single batch, the next update gives the loss anyway.

Rows carry a gap-free ``ordinal`` (their position in the training order). The executors keep
them as Arrow blocks by position, in memory or on disk, for every candidate and epoch. A job
reads only the blocks it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsight.operators.dense import (ROWS_AT_ONCE, DenseModel, feature_matrix, forward, gradient_sums, label_codes,
                                      log_softmax)
from formsight.runtime import ship_package

OPTIMIZERS = ["sgd", "momentum", "adam", "rmsprop"]
# Update-rule constants: momentum μ, Adam β₁, β₂ and ε, RMSprop decay ρ and ε.
MOMENTUM = 0.9
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8
RMSPROP_DECAY = 0.9
RMSPROP_EPSILON = 1e-8
# Positions that a block of rows covers; one task works through the small batches of a block.
RUN_ROWS = 524_288
# Rows of a block that a task holds at once.
PIECE_ROWS = 65_536
# Epochs whose losses are summed in one pass.
_LOSSES_AT_ONCE = 32
# Candidates that train at the same time.
_SIDE_BY_SIDE = 32


@dataclass
class Candidate:
    """One training configuration."""
    candidate_id: int
    optimizer: str
    rates: list            # learning rate of each epoch, or of each update
    batch_size: int | None
    regularization: float
    n_hidden: int = 0
    hidden_size: int | None = None
    activation: str | None = None
    per_update: bool = False


@dataclass
class _Run:
    candidate: Candidate
    model: DenseModel
    mask: np.ndarray                      # 1 for weights, 0 for biases
    state: dict = field(default_factory=dict)
    updates: int = 0
    begun: np.ndarray | float = 0.0       # sums over the first rows of a batch that the next block ends
    history: list = field(default_factory=list)


def initial_model(c: Candidate, n_features: int, classes: list, seed: int) -> DenseModel:
    """Zero weights without hidden layers; seeded Glorot-normal weights with them."""
    sizes = [n_features] + [c.hidden_size] * c.n_hidden + [len(classes)]
    rng = np.random.default_rng([seed, c.candidate_id])
    layers = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        if c.n_hidden == 0:
            w = np.zeros((fan_in, fan_out))
        else:
            w = rng.normal(0.0, np.sqrt(2.0 / (fan_in + fan_out)), size=(fan_in, fan_out))
        layers.append((w, np.zeros(fan_out)))
    return DenseModel(c.candidate_id, n_features, c.activation, 0.01, c.regularization,
                      list(classes), layers)


def _bias_mask(model: DenseModel) -> np.ndarray:
    return np.concatenate([np.concatenate([np.ones(w.size), np.zeros(b.size)]) for w, b in model.layers])


def apply_update(run: _Run, grad: np.ndarray, eta: float) -> None:
    """One step of the candidate's update rule on all weights and biases."""
    w = run.model.flat()
    rule = run.candidate.optimizer
    s = run.state
    run.updates += 1
    if rule == "sgd":
        w = w - eta * grad
    elif rule == "momentum":
        v = MOMENTUM * s.get("v", 0.0) - eta * grad
        s["v"] = v
        w = w + v
    elif rule == "adam":
        t = run.updates
        m = ADAM_BETA1 * s.get("m", 0.0) + (1 - ADAM_BETA1) * grad
        v = ADAM_BETA2 * s.get("v", 0.0) + (1 - ADAM_BETA2) * grad * grad
        s["m"], s["v"] = m, v
        m_hat = m / (1 - ADAM_BETA1 ** t)
        v_hat = v / (1 - ADAM_BETA2 ** t)
        w = w - eta * m_hat / (np.sqrt(v_hat) + ADAM_EPSILON)
    elif rule == "rmsprop":
        c = RMSPROP_DECAY * s.get("c", 0.0) + (1 - RMSPROP_DECAY) * grad * grad
        s["c"] = c
        w = w - eta * grad / (np.sqrt(c) + RMSPROP_EPSILON)
    else:
        raise ValueError(f"unknown optimizer {rule!r}; expected one of {OPTIMIZERS}")
    run.model.set_flat(w)


def _step_sums(batches, specs):
    """Per task: gradient sums over each spec's batch rows and loss sums over all rows.

    One row per (candidate, kind) with the sums as an array: kind 0 holds the
    gradient followed by the loss sum and row count of the batch, kind 1 the loss sum
    and row count of all rows.
    """
    totals = {}

    def add(cid: int, kind: int, sums: np.ndarray) -> None:
        totals[cid, kind] = totals[cid, kind] + sums if (cid, kind) in totals else sums

    for batch in batches:
        ordinal = batch.column("ordinal").to_numpy(zero_copy_only=False)
        decoded = {}
        for cid, model, lo, hi, want_loss in specs:
            shape = (model.n_features, tuple(model.classes))
            if shape not in decoded:
                x, valid = feature_matrix(batch.column("features"), model.n_features)
                y = label_codes(batch.column("label"), model.classes)[valid]
                pos = ordinal[valid]
                keep = y >= 0
                decoded[shape] = (x[keep], y[keep], pos[keep])
            x, y, pos = decoded[shape]
            if hi > lo:
                inside = (pos >= lo) & (pos < hi)
                if inside.any():
                    grad, loss = gradient_sums(model, x[inside], y[inside])
                    add(cid, 0, np.append(grad, [loss, float(inside.sum())]))
            if want_loss and len(y):
                logp = log_softmax(forward(model, x)[2])
                add(cid, 1, np.array([float(-logp[np.arange(len(y)), y].sum()), float(len(y))]))
    if totals:
        cids, kinds = zip(*totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cids, pa.int64()), pa.array(kinds, pa.int32()),
             pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))],
            names=["cid", "kind", "sums"])


def _sums(blocks: RDD, parts: range, specs: list[tuple]) -> dict:
    """``{(cid, kind): summed vector}`` of ``_step_sums`` over some of the blocks."""
    totals = {}
    for partial in blocks.context.runJob(blocks, lambda stored: _step_sums(_slices(stored), specs), parts):
        for r in partial.to_pylist():
            key = r["cid"], r["kind"]
            totals[key] = totals.get(key, 0.0) + np.array(r["sums"])
    return totals


def _store_blocks(rows: DataFrame, n_rows: int) -> RDD:
    """``rows`` in order, a partition per RUN_ROWS positions, as serialized Arrow pieces that the executors keep."""
    schema = pa.schema([("ordinal", pa.int64()), ("features", pa.list_(pa.float64())), ("label", pa.string())])

    def packed(rows: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, schema) as stream:
            stream.write_table(rows.combine_chunks())
        return pa.record_batch([pa.array([sink.getvalue().to_pybytes()])], ["piece"])

    def pack(batches):
        held = schema.empty_table()
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_arrays(batch.columns, schema=schema)])
            while len(held) >= PIECE_ROWS:
                yield packed(held.slice(0, PIECE_ROWS))
                held = held.slice(PIECE_ROWS)
        if len(held):
            yield packed(held)

    part = F.floor(F.col("ordinal") / RUN_ROWS).cast("int")
    # Kept as they are: to serialize and compress pieces again would cost more than most tasks do with them.
    blocks = (rows.select(F.col("ordinal").cast("long"), "features", "label")
              .repartitionById(max(1, -(-n_rows // RUN_ROWS)), part).sortWithinPartitions("ordinal")
              .mapInArrow(pack, "piece binary").rdd.map(lambda row: bytes(row["piece"]))
              .persist(StorageLevel.MEMORY_AND_DISK_DESER))
    blocks.count()
    return blocks


def _slices(stored):
    """The rows of stored blocks in batches that suit a processor's cache."""
    for block in stored:
        batch = pa.ipc.open_stream(block).read_next_batch()
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _run_updates(stored, run: _Run, steps: list[tuple[int, int, float]]) -> list[tuple[_Run, list[float]]]:
    """Make the updates of consecutive batches ``(lo, hi, rate)`` with the rows of one block, piece by piece.

    Returns the run after them and the loss of each batch just before its update. Of a batch
    that goes on in the next piece or block, the run keeps the sums so far.
    """
    model = run.model
    losses = []
    for piece in stored:
        batch = pa.ipc.open_stream(piece).read_next_batch()
        x, valid = feature_matrix(batch.column("features"), model.n_features)
        ordinal = batch.column("ordinal").to_numpy()
        y, pos, end = label_codes(batch.column("label"), model.classes)[valid], ordinal[valid], ordinal[-1] + 1
        if (y < 0).any():
            x, y, pos = x[y >= 0], y[y >= 0], pos[y >= 0]
        for lo, hi, rate in steps[len(losses):]:
            if lo >= end:
                break
            rows = slice(*np.searchsorted(pos, [lo, hi]))
            grad, loss = gradient_sums(model, x[rows], y[rows])
            sums = run.begun + np.append(grad, [loss, rows.stop - rows.start])
            run.begun = sums if hi > end else 0.0
            if hi <= end:
                losses.append(_update(run, sums, rate))
    return [(run, losses)]


def _update(run: _Run, sums: np.ndarray, rate: float) -> float:
    """Update the weights from a batch's gradient, loss and row count; returns its mean loss before that."""
    grad, loss, n = sums[:-2], sums[-2], sums[-1]
    if not n:
        return float("nan")
    before = loss / n + run.model.penalty()
    apply_update(run, grad / n + run.candidate.regularization * run.mask * run.model.flat(), rate)
    return float(before)


def _train_one(blocks: RDD, n_rows: int, run: _Run) -> _Run:
    """The run after all updates of its candidate, with their history."""
    c = run.candidate
    size = c.batch_size or max(n_rows, 1)
    per_epoch = max(1, -(-n_rows // size))
    total = len(c.rates) if c.per_update else len(c.rates) * per_epoch
    n_blocks = blocks.getNumPartitions()
    history = []
    losses, ended = {}, {}      # by epoch: the loss after it, or the model as long as its loss is unknown

    def settle() -> None:
        sums = _sums(blocks, range(n_blocks), [(epoch, model, 0, 0, True) for epoch, model in ended.items()])
        for epoch, model in ended.items():
            loss, n = sums.get((epoch, 1), (0.0, 0.0))
            losses[epoch] = float(loss / n + model.penalty()) if n else float("nan")
        ended.clear()

    for epoch in range(-(-total // per_epoch)):
        done = epoch * per_epoch
        n_batches = min(per_epoch, total - done)

        def step(batch: int) -> tuple[int, int, float]:
            return (batch * size, min((batch + 1) * size, n_rows),
                    float(c.rates[done + batch if c.per_update else epoch]))

        before = []
        if size > RUN_ROWS:
            for lo, hi, rate in map(step, range(n_batches)):
                parts = range(lo // RUN_ROWS, max(hi - 1, lo) // RUN_ROWS + 1)
                sums = _sums(blocks, parts, [(c.candidate_id, run.model, lo, hi, False)])
                before.append(_update(run, sums.get((c.candidate_id, 0), np.zeros(2)), rate))
        else:
            for part in range(n_blocks):
                end = min((part + 1) * RUN_ROWS, n_rows)
                steps = [step(batch) for batch in range(part * RUN_ROWS // size, min(max(1, -(-end // size)), n_batches))]
                if steps and n_rows:
                    [(run, found)] = blocks.context.runJob(
                        blocks, lambda stored, run=run, steps=steps: _run_updates(stored, run, steps), [part])
                    before += found
            before = before or [float("nan")]
        if c.per_update:
            history += [(c.candidate_id, done + i, epoch, step(i)[2], loss) for i, loss in enumerate(before)]
            continue
        if per_epoch == 1 and epoch - 1 in ended:
            losses[epoch - 1] = before[0]
            del ended[epoch - 1]
        ended[epoch] = run.model.copy()
        if len(ended) == _LOSSES_AT_ONCE:
            settle()
    if ended:
        settle()
    run.history = history or [(c.candidate_id, epoch, float(c.rates[epoch]), losses[epoch]) for epoch in sorted(losses)]
    return run


def train(rows: DataFrame, n_rows: int, candidates: list[Candidate], classes: list,
          n_features: int, seed: int = 42) -> tuple[list[tuple], list[DenseModel]]:
    """Train every candidate on ``rows`` (``ordinal, features, label``, ordinals 0..n_rows-1).

    Returns the history ``(candidate_id, epoch, learning_rate, loss)`` and the
    final models. The loss after an epoch is the mean cross-entropy over all
    rows plus the L2 penalty on weights. Candidates with a rate per update have a
    history of updates instead, ``(candidate_id, step, epoch, learning_rate, loss)``,
    with the loss over the update's batch just before it.
    """
    ship_package(rows.sparkSession)
    models = [initial_model(c, n_features, classes, seed) for c in candidates]
    runs = [_Run(c, model, _bias_mask(model)) for c, model in zip(candidates, models)]
    blocks = _store_blocks(rows, n_rows)
    with ThreadPoolExecutor(_SIDE_BY_SIDE) as pool:
        runs = list(pool.map(lambda run: _train_one(blocks, n_rows, run), runs))
    blocks.unpersist()
    return [h for run in runs for h in run.history], [run.model for run in runs]
