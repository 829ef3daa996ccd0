import hashlib

import numpy as np
import pytest

from lodestar.operators.networks import (Setting, flat, gradients, initial_layers, kept_units, log_probabilities, shaped,
                                         train_networks)
from lodestar.plans.embeddings import nn_regularization_compare, regularization_from
from tests.oracle import duck


@pytest.mark.parametrize("hidden", [(), (5,), (6, 5, 4)])
@pytest.mark.parametrize("dropout", [0.0, 0.4])
def test_gradients_match_finite_differences(hidden, dropout):
    draw = np.random.default_rng(1)
    sizes = [3, *hidden, 4]
    x, y, keys = draw.normal(size=(20, 3)), draw.integers(0, 4, 20), np.arange(20)
    values = flat(initial_layers(sizes, 2)) + draw.normal(0, 0.1, len(flat(initial_layers(sizes, 2))))
    masks = [kept_units(keys, 1, i, n, dropout) for i, n in enumerate(hidden)] if dropout else ()

    def loss(v):
        logs, _ = log_probabilities(x, shaped(v, sizes), masks)
        return -logs[np.arange(20), y].sum()

    step = 1e-6 * np.eye(len(values))
    slopes = [(loss(values + d) - loss(values - d)) / 2e-6 for d in step]
    assert np.allclose(gradients(x, y, shaped(values, sizes), masks), slopes, atol=1e-4)


def test_dropout_leaves_out_the_asked_share_and_keeps_the_mean():
    kept = kept_units(np.arange(4000), 3, 0, 16, 0.25)
    assert abs((kept == 0).mean() - 0.25) < 0.01 and abs(kept.mean() - 1) < 0.02
    assert not (kept == kept_units(np.arange(4000), 4, 0, 16, 0.25)).all()


def test_training_does_not_depend_on_partitions(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(v) for v in draw.normal(size=3) + i % 2 * 2], i % 2) for i in range(200)]
    data = spark.createDataFrame(rows, "k long, x array<double>, y int")
    settings = [Setting("plain"), Setting("stop", patience=2, dropout=0.3)]
    one, many = (train_networks(data.repartition(n), "k", "x", "y", settings, 2, hidden=(4,), passes=8) for n in (1, 5))
    assert all(np.allclose(flat(one[s.name]), flat(many[s.name])) for s in settings)
    assert not np.allclose(flat(one["plain"]), flat(one["stop"]))


def test_comparison_reaches_the_nearest_mean(spark, sf001):
    rows = duck(sf001).execute("SELECT DISTINCT vector_id, features, label FROM labelled_vectors "
                               "WHERE label IS NOT NULL AND len(features) = 24").fetchall()
    rows = [r for r in rows if None not in r[1]]
    test = np.array([int(hashlib.md5(f"split:{r[0]}".encode()).hexdigest()[:8], 16) % 10_000 < 2000 for r in rows])
    x, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    classes = np.unique(y[~test])
    means = np.array([x[~test & (y == c)].mean(axis=0) for c in classes])
    nearest = classes[((x[test][:, None] - means) ** 2).sum(axis=2).argmin(axis=1)]
    found = {r.setting: r for r in nn_regularization_compare(spark, sf001).collect()}
    assert set(found) == {"none", "weight_decay", "dropout", "early_stopping"}
    assert all((r.n_train, r.n_test) == ((~test).sum(), test.sum()) for r in found.values())
    assert max(r.test_accuracy for r in found.values()) >= 0.9 * (nearest == y[test]).mean()
    assert found["none"].train_loss == min(r.train_loss for r in found.values())


def test_comparison_without_rows(spark):
    empty = spark.createDataFrame([], "vector_id long, features array<float>, label int, is_test boolean")
    assert {tuple(r)[1:] for r in regularization_from(empty).collect()} == {(0, 0, None, None, None, None)}
