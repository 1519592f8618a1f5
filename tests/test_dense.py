"""Dense models: probabilities against NumPy, gradients against finite differences."""

from __future__ import annotations

import numpy as np
import pytest

from formsight.operators import dense


def _model(n_hidden, activation, seed=0):
    rng = np.random.default_rng(seed)
    sizes = [12] + [5] * n_hidden + [3]
    layers = [(rng.normal(size=(a, b)), rng.normal(size=b)) for a, b in zip(sizes[:-1], sizes[1:])]
    return dense.DenseModel(1, 12, activation, 0.05, 0.01, ["ChatGPT", "Claude", "Gemini"], layers)


def _examples(spark, n=60, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=12).tolist(), ["ChatGPT", "Claude", "Gemini"][i % 3]) for i in range(n)]
    # Odd rows made up for the test: wrong length, a null element, a NaN, an unknown label.
    rows += [(1000, [1.0] * 11, "Claude"), (1001, [1.0] * 11 + [None], "Claude"),
             (1002, [float("nan")] * 12, "Claude"), (1003, [0.5] * 12, "claude"), (1004, None, "Gemini")]
    return spark.createDataFrame(rows, "example_id bigint, features array<double>, label string"), rows


def _loss(model, x, y):
    logp = dense.log_softmax(dense.forward(model, x)[2])
    return -logp[np.arange(len(y)), y].mean() + model.penalty()


@pytest.mark.parametrize("n_hidden,activation", [(0, None), (1, "sigmoid"), (1, "relu"),
                                                 (2, "tanh"), (1, "leaky_relu")])
def test_gradient_matches_finite_differences(spark, n_hidden, activation):
    model = _model(n_hidden, activation)
    df, rows = _examples(spark)
    grads = {(r["layer"], r["i"], r["j"]): r["gradient"]
             for r in dense.gradient_table(df, [model]).collect()}
    x = np.array([r[1] for r in rows[:60]])
    y = np.array([i % 3 for i in range(60)])
    base = model.flat()
    layout = dense._layout(model)
    for at in range(0, len(base), max(1, len(base) // 25)):
        eps = 1e-6
        up, down = model.copy(), model.copy()
        v = base.copy(); v[at] += eps; up.set_flat(v)
        v = base.copy(); v[at] -= eps; down.set_flat(v)
        numeric = (_loss(up, x, y) - _loss(down, x, y)) / (2 * eps)
        key = (int(layout[0][at]), int(layout[1][at]), int(layout[2][at]))
        assert grads[key] == pytest.approx(numeric, rel=1e-4, abs=1e-6)


def test_predict_proba_and_evaluate(spark):
    model = _model(1, "tanh")
    df, rows = _examples(spark)
    got = {r["example_id"]: r for r in dense.predict_proba(df, [model]).collect()}
    assert len(got) == len(rows)
    x = np.array([r[1] for r in rows[:60]])
    p = dense.probabilities(model, x)
    for i in range(60):
        assert got[i]["probability"] == pytest.approx(p[i].tolist(), abs=1e-12)
        assert sum(got[i]["probability"]) == pytest.approx(1.0, abs=1e-12)
        assert got[i]["prediction"] == model.classes[int(np.argmax(p[i]))]
    for bad in (1000, 1001, 1002, 1004):
        assert got[bad]["probability"] is None and got[bad]["prediction"] is None
    assert got[1003]["prediction"] is not None
    ev = dense.evaluate(df, [model]).first()
    y = np.array([i % 3 for i in range(60)])
    assert ev["n"] == 60
    assert ev["loss"] == pytest.approx(_loss(model, x, y), rel=1e-10)
    assert ev["accuracy"] == pytest.approx(float((p.argmax(axis=1) == y).mean()))


def test_loss_stays_finite_for_confident_wrong_predictions(spark):
    model = _model(0, None)
    model.layers[0] = (model.layers[0][0] * 1e4, model.layers[0][1])
    df, _ = _examples(spark)
    assert np.isfinite(dense.evaluate(df, [model]).first()["loss"])


def test_saved_models_score_identically(spark, scratch, data_dir):
    from formsight.plans.stored_models import predict_proba, save_load_dense_model
    from formsight.sources.model_store import load_dense_models

    tables = f"{data_dir}/sf0.001"
    loaded_weights = save_load_dense_model(spark, tables, f"{scratch}/models")
    original = spark.read.parquet(f"{tables}/weights.parquet")
    assert loaded_weights.exceptAll(original).count() == 0
    assert original.exceptAll(loaded_weights).count() == 0
    models, weights = load_dense_models(spark.newSession(), f"{scratch}/models")
    again = dense.predict_proba(spark.read.parquet(f"{tables}/examples.parquet"),
                                dense.load_models(models, weights))
    first = predict_proba(spark, tables)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
