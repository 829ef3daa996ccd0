"""Small dense neural networks over feature-vector tables.

Scoring and training run in Python workers on Arrow batches with NumPy
(``mapInArrow``); the weights travel as a broadcast variable.  Training is
full-batch gradient descent: every epoch each partition returns the sums
of its gradients and losses, Spark adds them up, and the driver keeps only
the weights.  Dropout masks come from a hash of the row key, the epoch and
the unit, so retries and repartitioning never change them.

Vectors arrive as Arrow lists and are read as one matrix, without a loop
over rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.hashing import hash_bucket
from lodestar.operators.networks import matrix
from lodestar.operators.periods import with_scalars

ACTIVATIONS = ("identity", "relu", "sigmoid", "tanh", "softmax")


@dataclass(frozen=True)
class Dense:
    """One dense layer: ``activation(x @ weights + bias)``; weights are inputs x outputs."""
    weights: np.ndarray
    bias: np.ndarray
    activation: str

    def __post_init__(self):
        if self.activation not in ACTIVATIONS:
            raise ValueError(f"unknown activation {self.activation}")


def forward_kernel():
    """A NumPy forward pass: (X, [(W, b, act), ...]) -> output of the last layer."""
    import numpy as np

    def activate(z, act):
        if act == "relu":
            return np.maximum(z, 0.0)
        if act == "sigmoid":
            return 1.0 / (1.0 + np.exp(-z))
        if act == "tanh":
            return np.tanh(z)
        if act == "softmax":
            e = np.exp(z - z.max(axis=1, keepdims=True))
            return e / e.sum(axis=1, keepdims=True)
        return z

    def forward(x, layers):
        h = x
        for w, b, act in layers:
            h = activate(h @ w + b, act)
        return h

    return forward


def batch_score(df: DataFrame, key: str, features: str, layers: Sequence[Dense],
                keep: Sequence[str] = ()) -> DataFrame:
    """Forward pass over every row: ``key``, the ``keep`` columns unchanged, ``probs`` (last layer
    outputs) and ``prediction`` (index of the largest output, ties to the lower index).  NULL or
    short vectors give NULLs.  Passing columns through (such as a label) spares a join back."""
    keep = [c for c in keep if c not in (key, features)]
    n_inputs = layers[0].weights.shape[0]
    bc = df.sparkSession.sparkContext.broadcast(
        [(np.asarray(l.weights, dtype="float64"), np.asarray(l.bias, dtype="float64"), l.activation) for l in layers])
    forward = forward_kernel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = bc.value
        for batch in batches:
            lists = batch.column(features)
            fit = pc.fill_null(pc.equal(pc.list_value_length(lists), n_inputs), False)
            x = lists.filter(fit).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, n_inputs)
            whole = ~np.isnan(x).any(axis=1)  # a NULL element is NaN here
            out = forward(x[whole], weights)
            place = np.full(batch.num_rows, -1)
            place[np.flatnonzero(fit.to_numpy(zero_copy_only=False))[whole]] = np.arange(len(out))
            place = pa.array(place, mask=place < 0)
            ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            probs = pa.ListArray.from_arrays(ends, out.ravel()).take(place)
            best = pa.array(out.argmax(axis=1).astype(np.int32)).take(place)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), *(batch.column(c) for c in keep), probs, best],
                [key, *keep, "probs", "prediction"])

    schema = T.StructType([T.StructField(key, T.LongType()), *[df.schema[c] for c in keep],
                           T.StructField("probs", T.ArrayType(T.DoubleType())),
                           T.StructField("prediction", T.IntegerType())])
    return df.select(key, features, *keep).mapInArrow(score, schema)


# ------------------------------------------------------------------ training

def gradient_kernel(n_inputs: int, hidden: int, classes: int, dropout: float):
    """Loss and gradient sums of a one-hidden-layer ReLU/softmax classifier on a batch.

    Returns ``kernel(x, y, keys, epoch, params, train)`` -> (flat gradient sum,
    loss sum).  ``params`` is the flat vector [W1, b1, W2, b2].
    """
    import numpy as np

    sizes = [(n_inputs, hidden), (hidden,), (hidden, classes), (classes,)]

    def unpack(params):
        out, at = [], 0
        for s in sizes:
            k = int(np.prod(s))
            out.append(params[at:at + k].reshape(s))
            at += k
        return out

    def keep_mask(keys, epoch):
        # splitmix64 of (key, epoch, unit): a fixed pseudo-random number per row, epoch and unit
        units = np.arange(hidden, dtype=np.uint64)
        with np.errstate(over="ignore"):
            z = (keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
                 + np.uint64(epoch) * np.uint64(0xBF58476D1CE4E5B9) + units[None, :])
            z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            z = z ^ (z >> np.uint64(31))
        u = (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)
        return (u >= dropout).astype(np.float64) / (1.0 - dropout)

    def kernel(x, y, keys, epoch, params, train):
        w1, b1, w2, b2 = unpack(params)
        z1 = x @ w1 + b1
        h = np.maximum(z1, 0.0)
        mask = keep_mask(keys, epoch) if (train and dropout > 0) else np.ones_like(h)
        hd = h * mask
        z2 = hd @ w2 + b2
        z2 = z2 - z2.max(axis=1, keepdims=True)
        logp = z2 - np.log(np.exp(z2).sum(axis=1, keepdims=True))
        loss = -logp[np.arange(len(y)), y].sum()
        p = np.exp(logp)
        p[np.arange(len(y)), y] -= 1.0
        g_w2 = hd.T @ p
        g_b2 = p.sum(axis=0)
        dh = (p @ w2.T) * mask * (z1 > 0)
        g_w1 = x.T @ dh
        g_b1 = dh.sum(axis=0)
        return np.concatenate([g_w1.ravel(), g_b1, g_w2.ravel(), g_b2]), float(loss)

    return kernel


def train_classifier(df: DataFrame, key: str, features: str, label: str, hidden: int = 16, classes: int = 10,
                     lr: float = 0.1, epochs: int = 50, l2: float = 1e-4, dropout: float = 0.0,
                     patience: int | None = 5, val_share: float = 0.2, seed: int = 7,
                     val_salt: str = "nn_val") -> tuple[DataFrame, list[np.ndarray]]:
    """Full-batch gradient descent with weight decay, dropout and early stopping.

    Returns (per-epoch losses, best weights [W1, b1, W2, b2]).  The loss is
    mean cross-entropy plus ``l2 / 2`` times the squared weights; the
    validation rows (a salted hash share of the keys) get no dropout.
    """
    spark = df.sparkSession
    # The most frequent length, the shorter one of a tie; vectors of another length cannot be used.
    lengths = df.filter(F.col(features).isNotNull()).groupBy(F.size(features).alias("n")).count()
    n_inputs = lengths.orderBy(F.desc("count"), "n").first()["n"]
    data = (df.select(key, features, label)
            .filter((F.size(features) == n_inputs) & ~F.exists(features, lambda x: x.isNull() | F.isnan(x))
                    & F.col(label).isNotNull())
            .withColumn("_val", hash_bucket(key, val_salt) < F.lit(int(round(val_share * 10_000))))
            .persist())
    rng = np.random.default_rng(seed)
    params = np.concatenate([
        rng.normal(0, np.sqrt(2.0 / n_inputs), n_inputs * hidden), np.zeros(hidden),
        rng.normal(0, np.sqrt(1.0 / hidden), hidden * classes), np.zeros(classes)])
    n_w1 = n_inputs * hidden
    decay = np.zeros_like(params)
    decay[:n_w1] = 1.0
    decay[n_w1 + hidden:n_w1 + hidden + hidden * classes] = 1.0
    kernel = gradient_kernel(n_inputs, hidden, classes, dropout)
    size = len(params)
    history, best, best_loss, since_best = [], params.copy(), np.inf, 0
    try:
        for epoch in range(epochs):
            bc = spark.sparkContext.broadcast(params)

            def partition_sums(batches, epoch=epoch, bc=bc):
                p = bc.value
                g = np.zeros(size)
                totals = np.zeros(4)
                for batch in batches:
                    if not batch.num_rows:
                        continue
                    x = matrix(batch, features)
                    y, keys, val = (batch.column(c).to_numpy(zero_copy_only=False) for c in (label, key, "_val"))
                    if (~val).any():
                        gg, loss = kernel(x[~val], y[~val], keys[~val], epoch, p, True)
                        g += gg
                        totals[0] += loss
                        totals[1] += (~val).sum()
                    if val.any():
                        _, vloss = kernel(x[val], y[val], keys[val], epoch, p, False)
                        totals[2] += vloss
                        totals[3] += val.sum()
                idx = np.concatenate([np.arange(size), -np.arange(1, 5)])
                yield pa.RecordBatch.from_arrays([pa.array(idx), pa.array(np.concatenate([g, totals]))], ["idx", "v"])

            sums = (data.mapInArrow(partition_sums, "idx long, v double")
                    .groupBy("idx").agg(F.sum("v").alias("v")).collect())
            bc.unpersist()
            vec = np.zeros(size)
            tot = np.zeros(4)
            for r in sums:
                if r["idx"] >= 0:
                    vec[r["idx"]] = r["v"]
                else:
                    tot[-r["idx"] - 1] = r["v"]
            n_train = max(tot[1], 1.0)
            penalty = 0.5 * l2 * float((params * decay) @ (params * decay))
            train_loss = tot[0] / n_train + penalty
            val_loss = tot[2] / tot[3] if tot[3] > 0 else None
            history.append((epoch, float(train_loss), None if val_loss is None else float(val_loss)))
            watched = val_loss if val_loss is not None else train_loss
            if watched < best_loss - 1e-12:
                best_loss, best, since_best = watched, params.copy(), 0
            else:
                since_best += 1
            if patience is not None and since_best >= patience:
                break
            params = params - lr * (vec / n_train + l2 * decay * params)
    finally:
        data.unpersist()
    best_epoch = min(range(len(history)), key=lambda i: history[i][2] if history[i][2] is not None else history[i][1])
    rows = [(e, t, v, e == history[best_epoch][0]) for e, t, v in history]
    losses = spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double, is_best boolean")
    w1 = best[:n_w1].reshape(n_inputs, hidden)
    b1 = best[n_w1:n_w1 + hidden]
    w2 = best[n_w1 + hidden:n_w1 + hidden + hidden * classes].reshape(hidden, classes)
    b2 = best[n_w1 + hidden + hidden * classes:]
    return losses, [w1, b1, w2, b2]


def classification_metrics(scored: DataFrame, label: str, prediction: str, classes: Sequence[int]) -> DataFrame:
    """Per class: support, predicted, precision, recall, F1; overall accuracy on every row."""
    rows = scored.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    cells = rows.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(F.count("*").alias("c"))
    spine = scored.sparkSession.createDataFrame([(int(c),) for c in classes], "class int")
    long = cells.select(F.explode(F.array(
        F.struct(F.col("t").cast("int").alias("class"), F.col("c").alias("support"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("t") == F.col("p"), F.col("c")).otherwise(0).alias("correct")),
        F.struct(F.col("p").cast("int").alias("class"), F.lit(0).cast("long").alias("support"), F.col("c").alias("predicted"),
                 F.lit(0).cast("long").alias("correct")))).alias("r")).select("r.*")
    per = long.groupBy("class").agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                                    F.sum("correct").alias("correct"))
    totals = cells.agg(F.sum("c").alias("_all"), F.sum(F.when(F.col("t") == F.col("p"), F.col("c"))).alias("_ok"))
    out = with_scalars(spine.join(per, "class", "left"), totals)
    zero = F.lit(0).cast("long")
    support, predicted, correct = (F.coalesce(F.col(c), zero) for c in ("support", "predicted", "correct"))
    precision = F.when(predicted > 0, correct / predicted)
    recall = F.when(support > 0, correct / support)
    f1 = F.when(precision.isNotNull() & recall.isNotNull() & ((precision + recall) > 0),
                2 * precision * recall / (precision + recall))
    return out.select("class", support.alias("support"), predicted.alias("predicted"), precision.alias("precision"),
                      recall.alias("recall"), f1.alias("f1"),
                      (F.coalesce(F.col("_ok"), zero) / F.col("_all")).alias("accuracy"))
