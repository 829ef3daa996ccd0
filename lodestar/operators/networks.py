"""Dense classifiers of any depth, several of them trained in the same passes over the data.

Every pass sums the gradients of all networks over the rows of each
partition with NumPy; Spark adds them up by parameter, and the driver holds
only the weights.  Pseudo-random choices depend on the row's key, so
retries and another partitioning change nothing but the order of sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.hashing import hash_bucket

Layers = list[tuple[np.ndarray, np.ndarray]]  # weights (inputs x outputs) and biases


@dataclass(frozen=True)
class Setting:
    """How one network is kept from learning its training rows by heart."""
    name: str
    l2: float = 0.0              # weight decay
    dropout: float = 0.0         # share of hidden units left out for each row and pass
    patience: int | None = None  # passes without a lower loss on held-back rows before training ends


def initial_layers(sizes: Sequence[int], seed: int) -> Layers:
    draw = np.random.default_rng(seed)
    return [(draw.normal(0, np.sqrt(2 / a), (a, b)), np.zeros(b)) for a, b in zip(sizes, sizes[1:])]


def flat(layers: Layers) -> np.ndarray:
    return np.concatenate([part.ravel() for layer in layers for part in layer])


def shaped(values: np.ndarray, sizes: Sequence[int]) -> Layers:
    """The layers whose ``flat`` form this is."""
    layers, at = [], 0
    for a, b in zip(sizes, sizes[1:]):
        layers.append((values[at:at + a * b].reshape(a, b), values[at + a * b:at + a * b + b]))
        at += a * b + b
    return layers


def kept_units(keys: np.ndarray, step: int, layer: int, units: int, dropout: float) -> np.ndarray:
    """1 / (1 - dropout) for units that stay and 0 for the others, fixed by the row's key, pass and layer."""
    mixed = keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(units, dtype=np.uint64)
    mixed += np.uint64((step * 64 + layer) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return ((mixed >> np.uint64(11)) / float(1 << 53) >= dropout) / (1 - dropout)


def log_probabilities(x: np.ndarray, layers: Layers, masks: Sequence[np.ndarray] = ()) -> tuple[np.ndarray, list]:
    """Logarithms of the softmax outputs, and the inputs of every layer; hidden units are rectified."""
    inputs = [x]
    for i, (weights, bias) in enumerate(layers[:-1]):
        hidden = np.maximum(inputs[-1] @ weights + bias, 0)
        inputs.append(hidden * masks[i] if masks else hidden)
    out = inputs[-1] @ layers[-1][0] + layers[-1][1]
    out -= out.max(axis=1, keepdims=True)
    return out - np.log(np.exp(out).sum(axis=1, keepdims=True)), inputs


def gradients(x: np.ndarray, y: np.ndarray, layers: Layers, masks: Sequence[np.ndarray] = ()) -> np.ndarray:
    """Sum over rows of the gradient of the cross-entropy, in ``flat`` form."""
    logs, inputs = log_probabilities(x, layers, masks)
    error = np.exp(logs)
    error[np.arange(len(y)), y] -= 1
    found = []
    for i in range(len(layers) - 1, -1, -1):
        found.append((inputs[i].T @ error, error.sum(axis=0)))
        if i:
            error = error @ layers[i][0].T * (inputs[i] > 0)
            if masks:
                error *= masks[i - 1]
    return flat(found[::-1])


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def summed(data: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``work``'s vectors over all batches; each place of the vector is added up by Spark."""
    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(batch) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = data.mapInArrow(partition, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def train_networks(data: DataFrame, key: str, features: str, label: str, settings: Sequence[Setting], classes: int,
                   hidden: Sequence[int] = (32, 16), passes: int = 40, rate: float = 0.05, held_back: float = 0.2,
                   seed: int = 7) -> dict[str, Layers]:
    """One network for each setting, from rows (key, features, label) without nulls and with equal lengths.

    All start from the same weights and take one step of Adam a pass.  With
    ``patience``, a share ``held_back`` of the rows only judges the network,
    which ends with the weights that did best there.
    """
    inputs = data.select(F.size(features).alias("n")).first()
    if not inputs:
        raise ValueError("no rows to train on")
    sizes = [inputs["n"], *hidden, classes]
    judged = hash_bucket(key, "held-back") < round(held_back * 10_000)
    rows = data.select(key, features, label, judged.alias("judges")).persist()
    weights = {s.name: flat(initial_layers(sizes, seed)) for s in settings}
    decayed = flat([(np.ones_like(w), np.zeros_like(b)) for w, b in initial_layers(sizes, seed)])
    best = {s.name: (np.inf, 0, weights[s.name]) for s in settings}  # loss, pass and weights
    moments = {s.name: (0.0, 0.0) for s in settings}
    active = list(settings)
    try:
        for step in range(1, passes + 1):
            now = {s.name: weights[s.name] for s in active}

            def work(batch: pa.RecordBatch, step: int = step, active: Sequence[Setting] = tuple(active),
                     now: dict = now) -> np.ndarray:
                x, y, keys, judges = (matrix(batch, features), *(batch.column(c).to_numpy(zero_copy_only=False)
                                                                 for c in (label, key, "judges")))
                found = []
                for s in active:
                    layers, use = shaped(now[s.name], sizes), np.full(len(y), True) if s.patience is None else ~judges
                    masks = [kept_units(keys[use], step, i, n, s.dropout) for i, n in enumerate(hidden)] if s.dropout else ()
                    loss = 0.0
                    if s.patience is not None:
                        logs, _ = log_probabilities(x[judges], layers)
                        loss = -logs[np.arange(len(logs)), y[judges]].sum()
                    found += [gradients(x[use], y[use], layers, masks), [use.sum(), loss, (~use).sum()]]
                return np.concatenate(found)

            sums = np.split(summed(rows, work), len(active))
            for s, total in zip(list(active), sums):
                slope, (count, loss, judging) = total[:-3], total[-3:]
                if s.patience is not None and judging:
                    if loss / judging < best[s.name][0]:
                        best[s.name] = loss / judging, step, now[s.name]
                    elif step - best[s.name][1] >= s.patience:
                        active.remove(s)
                        continue
                slope = slope / max(count, 1) + s.l2 * decayed * now[s.name]
                first, second = moments[s.name]
                first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
                moments[s.name] = first, second
                weights[s.name] = now[s.name] - rate * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            if not active:
                break
    finally:
        rows.unpersist()
    stopped = {s.name for s in settings if s.patience is not None and best[s.name][1]}
    return {name: shaped(best[name][2] if name in stopped else w, sizes) for name, w in weights.items()}


def quality(data: DataFrame, features: str, label: str, group: str, networks: dict[str, Layers]) -> DataFrame:
    """For each network and value of the boolean ``group``: n, loss (mean cross-entropy) and accuracy."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = matrix(batch, features), batch.column(label).to_numpy()
            for name, layers in networks.items():
                logs, _ = log_probabilities(x, layers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(y)), batch.column(group), pa.array(-logs[np.arange(len(y)), y]),
                     pa.array((logs.argmax(axis=1) == y).astype(float))], ["network", group, "loss", "hit"])

    return (data.select(features, label, group)
            .mapInArrow(work, f"network string, {group} boolean, loss double, hit double").groupBy("network", group)
            .agg(F.count("*").alias("n"), F.avg("loss").alias("loss"), F.avg("hit").alias("accuracy")))
