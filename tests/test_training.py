"""Lockstep training against a plain NumPy loop of the same update rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from formsight.operators import dense
from formsight.operators.training import Candidate, apply_update, train, _Run, _step_sums
from formsight.plans.training import train_sgd, train_step_schedule, train_survey_classifier
from formsight.sources.model_store import load_dense_models

CLASSES = ["ChatGPT", "Claude", "Gemini"]


def _numpy_training(x, y, c: Candidate):
    """Softmax regression trained by the textbook update rules, one batch at a time."""
    w = np.zeros((x.shape[1], 3))
    b = np.zeros(3)
    state = {}
    t = 0
    history = []
    n = len(y)
    size = c.batch_size or n

    def loss_and_grad(xb, yb):
        z = xb @ w + b
        z = z - z.max(axis=1, keepdims=True)
        p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        loss = -np.log(p[np.arange(len(yb)), yb]).mean() + 0.5 * c.regularization * np.sum(w * w)
        p[np.arange(len(yb)), yb] -= 1
        return loss, xb.T @ p / len(yb) + c.regularization * w, p.sum(axis=0) / len(yb)

    for epoch, eta in enumerate(c.rates):
        for lo in range(0, n, size):
            _, gw, gb = loss_and_grad(x[lo:lo + size], y[lo:lo + size])
            t += 1
            for name, g in (("w", gw), ("b", gb)):
                value = w if name == "w" else b
                if c.optimizer == "sgd":
                    value -= eta * g
                elif c.optimizer == "momentum":
                    v = 0.9 * state.get(name + "v", 0) - eta * g
                    state[name + "v"] = v
                    value += v
                elif c.optimizer == "adam":
                    m = 0.9 * state.get(name + "m", 0) + 0.1 * g
                    v = 0.999 * state.get(name + "v", 0) + 0.001 * g * g
                    state[name + "m"], state[name + "v"] = m, v
                    value -= eta * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
                else:
                    cache = 0.9 * state.get(name + "c", 0) + 0.1 * g * g
                    state[name + "c"] = cache
                    value -= eta * g / (np.sqrt(cache) + 1e-8)
        history.append(loss_and_grad(x, y)[0])
    return history


def test_update_rules_single_weight():
    # From w = 1 with eta 0.1: w after g = 0.5, then after g = -0.25.
    expected = {"sgd": (0.95, 0.975), "momentum": (0.95, 0.93), "adam": (0.900000002, 0.873366299),
                "rmsprop": (0.683772254, 0.831214201)}
    for rule, (first, second) in expected.items():
        model = dense.DenseModel(1, 1, None, 0.01, 0.0, ["a"], [(np.ones((1, 1)), np.zeros(0))])
        run = _Run(Candidate(1, rule, [0.1], None, 0.0), model, np.ones(1))
        apply_update(run, np.array([0.5]), 0.1)
        assert run.model.flat()[0] == pytest.approx(first, abs=1e-8)
        apply_update(run, np.array([-0.25]), 0.1)
        assert run.model.flat()[0] == pytest.approx(second, abs=1e-8)


def test_lockstep_training_matches_numpy(spark):
    rng = np.random.default_rng(5)
    n = 230
    x = rng.normal(size=(n, 12))
    y = rng.integers(0, 3, size=n)
    rows = [(i, x[i].tolist(), CLASSES[y[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string").repartition(4)
    candidates = [
        Candidate(1, "sgd", [0.1, 0.1, 0.05], None, 0.01),
        Candidate(2, "momentum", [0.05, 0.04, 0.03, 0.02], 64, 0.0),
        Candidate(3, "adam", [0.01] * 3, 100, 0.001),
        Candidate(4, "rmsprop", [0.01, 0.005], 50, 0.0),
    ]
    history, models = train(df, n, candidates, CLASSES, 12)
    for c in candidates:
        got = [h[3] for h in sorted(history) if h[0] == c.candidate_id]
        assert [h[2] for h in sorted(history) if h[0] == c.candidate_id] == c.rates
        assert got == pytest.approx(_numpy_training(x, y, c), rel=1e-9)


def test_rates_per_update_match_numpy(spark):
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(110, 12)), rng.integers(0, 3, size=110)
    rows = [(i, x[i].tolist(), CLASSES[y[i]]) for i in range(110)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string").repartition(3)
    rates = [0.1, 0.08, 0.06, 0.04, 0.02, 0.01]
    updates, models = train(df, 110, [Candidate(1, "sgd", rates, 50, 0.01, per_update=True)], CLASSES, 12)
    w, b, expected = np.zeros((12, 3)), np.zeros(3), []
    for step, rate in enumerate(rates):
        part = slice(step % 3 * 50, step % 3 * 50 + 50)
        p = np.exp(x[part] @ w + b)
        p /= p.sum(axis=1, keepdims=True)
        loss = -np.log(p[np.arange(len(p)), y[part]]).mean() + 0.005 * np.sum(w * w)
        expected.append((1, step, step // 3, rate, pytest.approx(loss)))
        p[np.arange(len(p)), y[part]] -= 1
        w, b = w - rate * (x[part].T @ p / len(p) + 0.01 * w), b - rate * p.mean(axis=0)
    assert updates == expected and expected[0][4] == np.log(3)
    assert models[0].layers[0][0] == pytest.approx(w)


def test_every_candidate_updates_without_gaps(spark, data_dir, scratch):
    rows = train_step_schedule(spark, f"{data_dir}/sf0.001", scratch).collect()
    by_candidate = {}
    for r in sorted(rows):
        by_candidate.setdefault(r["candidate_id"], []).append(r)
    assert len(by_candidate) > 5
    for updates in by_candidate.values():
        assert [r["step"] for r in updates] == list(range(len(updates)))
        assert updates[0]["batch_loss"] == pytest.approx(np.log(3))
    assert load_dense_models(spark, scratch)[0].count() == len(by_candidate)


def test_hidden_layers_train_reproducibly(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=12).tolist(), CLASSES[i % 3]) for i in range(90)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string")
    c = Candidate(7, "adam", [0.01] * 4, 32, 0.001, n_hidden=2, hidden_size=6, activation="relu")
    first, _ = train(df, 90, [c], CLASSES, 12, seed=3)
    again, _ = train(df, 90, [c], CLASSES, 12, seed=3)
    assert [h[3] for h in first] == pytest.approx([h[3] for h in again], rel=1e-12)
    assert all(np.isfinite(h[3]) and h[3] >= 0 for h in first)


def test_a_task_returns_one_sum_per_candidate_and_kind():
    rows = [([float(i), 1.0], "a" if i % 2 else "b", i) for i in range(10)]
    batches = [pa.record_batch([pa.array([r[k] for r in part]) for k in range(3)], ["features", "label", "ordinal"])
               for part in (rows[:3], rows[3:7], rows[7:])]
    model = dense.DenseModel(1, 2, None, 0.01, 0.0, ["a", "b"], [(np.zeros((2, 2)), np.zeros(2))])
    out = pa.Table.from_batches(list(_step_sums(iter(batches), [(1, model, 0, 8, True)]))).to_pylist()
    assert [(r["kind"], r["sums"][-1]) for r in out] == [(0, 8.0), (1, 10.0)]


def test_trained_models_score_alike_in_a_new_session(spark, data_dir, scratch):
    history = train_sgd(spark, f"{data_dir}/sf0.001", scratch)
    trained = {r["candidate_id"] for r in history.collect()}
    models, weights = load_dense_models(spark.newSession(), scratch)
    loaded = dense.load_models(models, weights)
    assert trained and {m.model_id for m in loaded} == trained
    examples = spark.read.parquet(f"{data_dir}/sf0.001/examples.parquet")
    last = {r["candidate_id"]: r["loss"] for r in history.orderBy("epoch").collect()}
    losses = {r["model_id"]: r["loss"] for r in dense.evaluate(dense.valid_examples(examples), loaded).collect()}
    assert losses == pytest.approx(last)


def test_small_batches_share_a_job(spark):
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(200, 12)), rng.integers(0, 3, size=200)
    rows = [(i, x[i].tolist(), CLASSES[y[i]]) for i in range(200)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string")
    c = Candidate(1, "momentum", [0.05, 0.02], 2, 0.01)
    before = set(jobs())
    history, _ = train(df, 200, [c], CLASSES, 12)
    assert [h[3] for h in history] == pytest.approx(_numpy_training(x, y, c), rel=1e-9)
    # 200 updates in two epochs.
    assert len(set(jobs()) - before) < 20


def test_large_batches_and_bounded_runs_match_numpy(spark, monkeypatch):
    monkeypatch.setattr("formsight.operators.training.RUN_ROWS", 40)
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(230, 12)), rng.integers(0, 3, size=230)
    rows = [(i, x[i].tolist(), CLASSES[y[i]]) for i in range(230)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string").repartition(4)
    candidates = [Candidate(1, "sgd", [0.1, 0.05], None, 0.01), Candidate(2, "momentum", [0.05, 0.04], 64, 0.0),
                  Candidate(3, "adam", [0.01] * 3, 7, 0.001), Candidate(4, "rmsprop", [0.01, 0.005], 30, 0.0)]
    history, _ = train(df, 230, candidates, CLASSES, 12)
    for c in candidates:
        assert [h[3] for h in history if h[0] == c.candidate_id] == pytest.approx(_numpy_training(x, y, c), rel=1e-9)


def test_losses_of_many_epochs_share_a_pass(spark):
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    rng = np.random.default_rng(11)
    x, y = rng.normal(size=(200, 12)), rng.integers(0, 3, size=200)
    rows = [(i, x[i].tolist(), CLASSES[y[i]]) for i in range(200)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string")
    c = Candidate(1, "adam", [0.01] * 12, 50, 0.01)
    before = set(jobs())
    history, _ = train(df, 200, [c], CLASSES, 12)
    assert [h[3] for h in history] == pytest.approx(_numpy_training(x, y, c), rel=1e-9)
    # Twelve epochs of updates, one pass for all their losses, and the jobs that store the rows.
    assert len(set(jobs()) - before) < 20


def test_small_batches_take_a_job_per_block_of_rows(spark, monkeypatch):
    monkeypatch.setattr("formsight.operators.training.RUN_ROWS", 40)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    rng = np.random.default_rng(12)
    x, y = rng.normal(size=(230, 12)), rng.integers(0, 3, size=230)
    rows = [(i, x[i].tolist(), CLASSES[y[i]]) for i in range(230)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string")
    c = Candidate(1, "rmsprop", [0.01] * 5, 30, 0.01)
    before = set(jobs())
    history, _ = train(df, 230, [c], CLASSES, 12)
    assert [h[3] for h in history] == pytest.approx(_numpy_training(x, y, c), rel=1e-9)
    # Eight batches in six blocks, five times; a batch may begin in one block and end in the next.
    assert len(set(jobs()) - before) < 5 * 6 + 8


def test_batches_that_cross_pieces_and_blocks_match_numpy(spark, monkeypatch):
    monkeypatch.setattr("formsight.operators.training.RUN_ROWS", 60)
    monkeypatch.setattr("formsight.operators.training.PIECE_ROWS", 25)
    rng = np.random.default_rng(13)
    x, y = rng.normal(size=(230, 12)), rng.integers(0, 3, size=230)
    rows = [(i, x[i].tolist(), CLASSES[y[i]]) for i in range(230)]
    df = spark.createDataFrame(rows, "ordinal bigint, features array<double>, label string").repartition(4)
    candidates = [Candidate(1, "sgd", [0.1, 0.05], None, 0.01), Candidate(2, "momentum", [0.05, 0.04], 55, 0.0),
                  Candidate(3, "adam", [0.01] * 3, 7, 0.001), Candidate(4, "rmsprop", [0.01, 0.005], 25, 0.0)]
    history, _ = train(df, 230, candidates, CLASSES, 12)
    for c in candidates:
        assert [h[3] for h in history if h[0] == c.candidate_id] == pytest.approx(_numpy_training(x, y, c), rel=1e-9)
