"""Linear fits against NumPy and optimality conditions; the network against NumPy and finite differences."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators.linear import fit, moments
from lodestar.operators.neural import Dense, batch_score, forward_kernel, gradient_kernel, train_classifier
from lodestar.plans.wells import FEATURES, LABEL, cross_validate_from, with_split
from lodestar.sources.tables import read_table


@pytest.fixture(scope="module")
def wells_np(spark, sf001):
    df = read_table(spark, sf001, "wells").distinct().dropna(subset=[*FEATURES, LABEL])
    pdf = df.toPandas()
    return df, pdf[FEATURES].to_numpy(), pdf[LABEL].to_numpy()


def test_ols_matches_numpy(wells_np):
    df, x, y = wells_np
    model = fit(moments(df, FEATURES, LABEL), FEATURES)
    a = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.allclose([model.intercept, *model.weights], coef, rtol=1e-8)
    resid = y - a @ coef
    assert abs(resid.sum()) < 1e-6 * len(y) * abs(y).mean()


def test_ridge_solves_scaled_normal_equations(wells_np):
    df, x, y = wells_np
    lam = 100.0
    model = fit(moments(df, FEATURES, LABEL), FEATURES, lam=lam)
    c = np.cov(x, rowvar=False, bias=True)
    cy = np.array([np.cov(x[:, j], y, bias=True)[0, 1] for j in range(x.shape[1])])
    sy = y.std()
    w = np.linalg.solve(c + (lam / sy) * np.diag(np.diag(c)), cy)
    assert np.allclose(model.weights, w, rtol=1e-8)
    assert model.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ w)
    assert np.allclose(fit(moments(df, FEATURES, LABEL), FEATURES, lam=0.0).weights,
                       fit(moments(df, FEATURES, LABEL), FEATURES).weights)


@pytest.mark.parametrize("lam,a", [(50.0, 1.0), (200.0, 0.5), (1.0, 0.3)])
def test_elastic_net_optimality(wells_np, lam, a):
    df, x, y = wells_np
    model = fit(moments(df, FEATURES, LABEL), FEATURES, lam=lam, l1_ratio=a)
    sx, sy = x.std(axis=0), y.std()
    xs, ys = (x - x.mean(axis=0)) / sx, (y - y.mean()) / sy
    b = np.array(model.weights) * sx / sy
    eff = lam / sy
    grad = xs.T @ (ys - xs @ b) / len(y) - eff * (1 - a) * b
    for j in range(len(b)):
        if b[j] != 0:
            assert grad[j] == pytest.approx(eff * a * np.sign(b[j]), rel=1e-6, abs=1e-9)
        else:
            assert abs(grad[j]) <= eff * a * (1 + 1e-6)


def test_one_feature_lasso_closed_form(spark):
    rng = np.random.default_rng(0)
    xv = rng.normal(size=200)
    yv = 3 * xv + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xv, yv)], "x double, y double")
    lam, a = 0.5, 0.7
    model = fit(moments(df, ["x"], "y"), ["x"], lam=lam, l1_ratio=a)
    sx, sy = xv.std(), yv.std()
    c = np.cov(xv, yv, bias=True)[0, 1]
    soft = np.sign(c / sx) * max(abs(c / sx) - lam * a, 0)
    assert model.weights[0] == pytest.approx(soft / (1 + lam * (1 - a) / sy) / sx, rel=1e-9)


def test_constant_feature_gets_zero_weight(spark):
    df = spark.createDataFrame([(float(i), 5.0, 2.0 * i + 1) for i in range(10)], "a double, k double, y double")
    model = fit(moments(df, ["a", "k"], "y"), ["a", "k"])
    assert model.weights[1] == 0.0 and model.weights[0] == pytest.approx(2.0) and model.intercept == pytest.approx(1.0)


def test_cross_validation_flags_one_best(spark, sf001):
    rows = with_split(read_table(spark, sf001, "wells").distinct().dropna(subset=[*FEATURES, LABEL]))
    out = cross_validate_from(rows.filter("not is_test"), FEATURES, LABEL, [0.0, 1.0, 1000.0]).collect()
    assert sum(r["best"] for r in out) == 1
    assert min(out, key=lambda r: (r["mean_rmse"], -r["lam"]))["best"]


def test_cross_validation_equals_refits_without_each_fold(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(90, 2)) * [1.0, 20.0] + [3.0, -7.0]
    y = x @ [2.0, 0.1] + draw.normal(size=90)
    fold = np.arange(90) % 4  # folds of unequal size
    rows = spark.createDataFrame([(int(k), *map(float, r), float(v)) for k, r, v in zip(fold, x, y)],
                                 "fold int, a double, b double, y double")
    errors = []
    for k in range(4):
        model = fit(moments(rows.where(F.col("fold") != k), ["a", "b"], "y"), ["a", "b"], lam=0.5)
        held = fold == k
        errors.append(np.sqrt(np.mean((y[held] - model.intercept - x[held] @ np.array(model.weights)) ** 2)))
    found = cross_validate_from(rows, ["a", "b"], "y", [0.5]).first()
    assert found["mean_rmse"] == pytest.approx(np.mean(errors), rel=1e-9)
    assert found["sd_rmse"] == pytest.approx(np.std(errors, ddof=1), rel=1e-9)


def test_batch_score_matches_numpy(spark):
    rng = np.random.default_rng(1)
    layers = [Dense(rng.normal(size=(4, 3)), rng.normal(size=3), "tanh"), Dense(rng.normal(size=(3, 2)), np.zeros(2), "softmax")]
    vecs = [rng.normal(size=4).tolist() for _ in range(20)] + [None, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], "id long, f array<double>")
    got = {r["id"]: r for r in batch_score(df, "id", "f", layers).collect()}
    x = np.array(vecs[:20])
    want = forward_kernel()(x, [(l.weights, l.bias, l.activation) for l in layers])
    for i in range(20):
        assert np.allclose(got[i]["probs"], want[i]) and got[i]["prediction"] == int(want[i].argmax())
    assert got[20]["probs"] is None and got[21]["prediction"] is None


def test_batch_score_passes_columns_through(spark):
    layers = [Dense(np.eye(2), np.zeros(2), "softmax")]
    df = spark.createDataFrame([(1, [0.0, 3.0], 1, "x"), (2, [2.0, 0.0], None, None), (3, None, 0, "z")],
                               "id long, f array<double>, label int, tag string")
    got = {r["id"]: r for r in batch_score(df, "id", "f", layers, keep=["label", "tag"]).collect()}
    assert [(got[i]["label"], got[i]["tag"], got[i]["prediction"]) for i in (1, 2, 3)] == \
        [(1, "x", 1), (None, None, 0), (0, "z", None)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    n_in, hidden, classes = 5, 4, 3
    kernel = gradient_kernel(n_in, hidden, classes, dropout=0.3)
    x = rng.normal(size=(12, n_in))
    y = rng.integers(0, classes, 12)
    keys = np.arange(12)
    params = rng.normal(size=n_in * hidden + hidden + hidden * classes + classes) * 0.5
    grad, _ = kernel(x, y, keys, 3, params, True)
    eps = 1e-6
    for j in rng.choice(len(params), 15, replace=False):
        up, down = params.copy(), params.copy()
        up[j] += eps
        down[j] -= eps
        numeric = (kernel(x, y, keys, 3, up, True)[1] - kernel(x, y, keys, 3, down, True)[1]) / (2 * eps)
        assert grad[j] == pytest.approx(numeric, rel=1e-4, abs=1e-6)


def test_training_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist(), int(rng.integers(0, 3))) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, f array<double>, label int")
    a, _ = train_classifier(df.repartition(1), "id", "f", "label", hidden=4, classes=3, epochs=5, dropout=0.2,
                            patience=None)
    b, _ = train_classifier(df.repartition(7), "id", "f", "label", hidden=4, classes=3, epochs=5, dropout=0.2,
                            patience=None)
    la = [r["train_loss"] for r in a.orderBy("epoch").collect()]
    lb = [r["train_loss"] for r in b.orderBy("epoch").collect()]
    assert np.allclose(la, lb, rtol=1e-9) and la[-1] < la[0]
