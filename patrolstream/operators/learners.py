"""Incremental linear SVM and multilayer perceptron trained by sharded passes.

MLlib has no warm-started incremental SVM or MLP, so each batch's update is written as Spark
work: training rows are hashed into shards of at most ``rows_per_shard`` rows, every shard runs
one local pass (NumPy, inside ``applyInPandas``) starting from the shared parameters, and the
shard results are averaged with weights equal to their row counts (parameter averaging). Only
model-sized data reaches the driver; the per-row work runs on executors.

Within a shard rows are visited in the order of a seeded hash of ``row_id``, so results do not
depend on the cluster layout.

Linear SVM (one-vs-rest): for each class, y = +1 for its label and -1 otherwise; with margin
m = y (w.x + b), every row shrinks w by (1 - eta alpha), and when m <= 1 adds eta y x to w and
eta y to b. An averaged pass yields the mean of the weights after each of its rows: single steps swing the
scores so much that the last weights alone predict worse than the most frequent label would. The prediction
is the class with the highest w.x + b, ties to the lowest label.

Perceptron: one tanh hidden layer, softmax output, cross-entropy with L2 penalty, Adam updates
over minibatches, Glorot-uniform initial weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SHARD = 50_000
SHARD_SCHEMA = "n long, state array<double>"


@dataclass
class LinearSVMParams:
    n_features: int
    n_classes: int
    alpha: float = 0.1
    eta: float = 0.01
    averaged: bool = False


def svm_initial(p: LinearSVMParams) -> np.ndarray:
    """Flat parameter vector: per class, its weights followed by its intercept."""
    return np.zeros(p.n_classes * (p.n_features + 1))


def svm_epoch(params: np.ndarray, x: np.ndarray, labels: np.ndarray, p: LinearSVMParams) -> np.ndarray:
    """One pass of hinge-loss SGD over the rows, all classes updated together."""
    if not len(x):
        return params
    # A row takes a few small array operations: classes lie side by side, and what does not depend on the weights is made beforehand.
    wb = params.reshape(p.n_classes, p.n_features + 1).T.copy()
    w, b, total = wb[:-1], wb[-1], np.zeros_like(wb)
    shrink = 1.0 - p.eta * p.alpha
    signs = np.where(np.asarray(labels)[:, None] == np.arange(1, p.n_classes + 1), 1.0, -1.0)
    for xi, with_one, y, step in zip(x, np.column_stack([x, np.ones(len(x))])[:, :, None], signs, p.eta * signs):
        active = y * (xi @ w + b) <= 1.0
        w *= shrink
        wb += with_one * (step * active)
        total += wb
    return total.T.ravel() / len(x) if p.averaged else wb.T.ravel()


def svm_model_entries(params: np.ndarray, p: LinearSVMParams) -> list[tuple[int, list[float], float]]:
    wb = params.reshape(p.n_classes, p.n_features + 1)
    return [(c + 1, [float(v) for v in wb[c, :-1]], float(wb[c, -1])) for c in range(p.n_classes)]


@dataclass
class PerceptronParams:
    n_features: int
    n_classes: int
    hidden: tuple[int, ...] = (100,)
    activation: str = "tanh"
    solver: str = "adam"
    alpha: float = 0.0001
    learning_rate: float = 0.001
    schedule: str = "constant"
    batch_size: int = 200
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    momentum: float = 0.9
    seed: int = 1
    sizes: list = field(init=False)

    def __post_init__(self):
        self.sizes = [self.n_features, *self.hidden, self.n_classes]

    def n_weights(self) -> int:
        return sum((a + 1) * b for a, b in zip(self.sizes[:-1], self.sizes[1:]))


def mlp_initial(p: PerceptronParams) -> np.ndarray:
    """Flat state: weights, then first and second optimiser moments, then the step count."""
    rng = np.random.RandomState(p.seed)
    parts = []
    for fan_in, fan_out in zip(p.sizes[:-1], p.sizes[1:]):
        factor = 2.0 if p.activation == "logistic" else 6.0
        bound = math.sqrt(factor / (fan_in + fan_out))
        weights = rng.uniform(-bound, bound, (fan_in, fan_out))
        bias = rng.uniform(-bound, bound, fan_out)
        parts.append(np.vstack([bias[None, :], weights]).ravel())
    w = np.concatenate(parts)
    return np.concatenate([w, np.zeros_like(w), np.zeros_like(w), [0.0]])


def _layers(w: np.ndarray, p: PerceptronParams):
    out, pos = [], 0
    for a, b in zip(p.sizes[:-1], p.sizes[1:]):
        block = w[pos:pos + (a + 1) * b].reshape(a + 1, b)
        out.append((block[0], block[1:]))
        pos += (a + 1) * b
    return out


def _act(z, kind):
    if kind == "tanh":
        return np.tanh(z)
    if kind == "relu":
        return np.maximum(z, 0.0)
    if kind == "logistic":
        return 1.0 / (1.0 + np.exp(-z))
    return z


def _act_grad(a, kind):
    if kind == "tanh":
        return 1.0 - a * a
    if kind == "relu":
        return (a > 0).astype(float)
    if kind == "logistic":
        return a * (1.0 - a)
    return np.ones_like(a)


def mlp_forward(w: np.ndarray, x: np.ndarray, p: PerceptronParams) -> list[np.ndarray]:
    acts = [x]
    layers = _layers(w, p)
    for i, (bias, weights) in enumerate(layers):
        z = acts[-1] @ weights + bias
        if i == len(layers) - 1:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            acts.append(e / e.sum(axis=1, keepdims=True))
        else:
            acts.append(_act(z, p.activation))
    return acts


def mlp_predict(w: np.ndarray, x: np.ndarray, p: PerceptronParams) -> np.ndarray:
    """Labels 1..n_classes of the highest output probability (ties to the lowest label)."""
    return np.argmax(mlp_forward(w, x, p)[-1], axis=1) + 1


def mlp_epoch(state: np.ndarray, x: np.ndarray, labels: np.ndarray, p: PerceptronParams) -> np.ndarray:
    """One pass of minibatch training from ``state`` (weights, moments, step).

    An average over shards may hold a fraction of a step; it is rounded, as in the saved state.
    """
    nw = p.n_weights()
    w, m, v, t = state[:nw].copy(), state[nw:2 * nw].copy(), state[2 * nw:3 * nw].copy(), round(state[-1])
    y = np.zeros((len(labels), p.n_classes))
    y[np.arange(len(labels)), labels.astype(int) - 1] = 1.0
    for start in range(0, len(x), p.batch_size):
        xb, yb = x[start:start + p.batch_size], y[start:start + p.batch_size]
        acts = mlp_forward(w, xb, p)
        layers = _layers(w, p)
        delta = acts[-1] - yb
        grads = []
        for i in range(len(layers) - 1, -1, -1):
            bias, weights = layers[i]
            gw = (acts[i].T @ delta + p.alpha * weights) / len(xb)
            gb = delta.mean(axis=0)
            grads.append(np.vstack([gb[None, :], gw]).ravel())
            if i > 0:
                delta = (delta @ weights.T) * _act_grad(acts[i], p.activation)
        g = np.concatenate(grads[::-1])
        t += 1
        if p.solver == "adam":
            m = p.beta1 * m + (1 - p.beta1) * g
            v = p.beta2 * v + (1 - p.beta2) * g * g
            rate = p.learning_rate * math.sqrt(1 - p.beta2 ** t) / (1 - p.beta1 ** t)
            w -= rate * m / (np.sqrt(v) + p.epsilon)
        else:
            m = p.momentum * m - p.learning_rate * g
            w += p.momentum * m - p.learning_rate * g
    return np.concatenate([w, m, v, [t]])


def _shard_trainer(update, state: np.ndarray, n_features: int):
    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_order", "row_id"])
        x = np.array(pdf["x"].tolist(), dtype=float).reshape(len(pdf), n_features)
        new = update(state, x, pdf["label"].to_numpy())
        return pd.DataFrame({"n": [len(pdf)], "state": [new]})
    return train


def sharded_pass(rows: DataFrame, n_rows: int, state: np.ndarray, update, n_features: int, seed: int,
                 rows_per_shard: int = DEFAULT_ROWS_PER_SHARD) -> np.ndarray:
    """One update pass over ``rows`` (row_id, x array<double>, label) from ``state``.

    Shards run ``update(state, x, labels)`` locally; their results are averaged by row count.
    """
    if n_rows == 0:
        return state
    shards = max(1, math.ceil(n_rows / rows_per_shard))
    keyed = rows.select(
        "row_id", "x", "label",
        F.pmod(F.xxhash64(F.lit(seed), F.col("row_id")), F.lit(shards)).cast("int").alias("shard"),
        F.xxhash64(F.lit(seed + 1), F.col("row_id")).alias("_order"))
    if shards == 1:
        # One shard: gather the rows into one task without a shuffle and run the pass there.
        trainer = _shard_trainer(update, state, n_features)

        def run(batches):
            frames = list(batches)
            if frames:
                yield trainer(pd.concat(frames, ignore_index=True))

        collected = keyed.coalesce(1).mapInPandas(run, SHARD_SCHEMA).collect()
        return np.array(collected[0]["state"]) if collected else np.array(state, dtype=float)
    out = keyed.groupBy("shard").applyInPandas(_shard_trainer(update, state, n_features), SHARD_SCHEMA)
    collected = out.select("n", F.posexplode("state").alias("idx", "value")).groupBy("idx").agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).collect()
    new = np.array(state, dtype=float)
    for r in collected:
        new[int(r["idx"])] = float(r["value"])
    return new


def highest_score(offsets: np.ndarray, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Index of the highest ``offsets + weights . x`` for every row of ``x``, ties to the lowest; adds up as the column forms do."""
    dots = np.zeros((len(x), len(offsets)))
    for j in range(x.shape[1]):
        dots += x[:, j:j + 1] * weights[:, j]
    return np.argmax(offsets + dots, axis=1)


def linear_best(model: Column, x: Column) -> Column:
    """Label with the highest w.x + b over an array of (label, weights, intercept); ties to the lowest."""
    def score(m):
        return m["intercept"] + F.aggregate(F.zip_with(m["weights"], x, lambda a, b: a * b), F.lit(0.0),
                                            lambda s, v: s + v)
    best = F.array_max(F.transform(model, lambda m: F.struct(score(m).alias("s"), (-m["label"]).alias("neg"))))
    return (-best["neg"]).cast("int")


def linear_model_literal(entries) -> Column:
    return F.array(*[F.struct(F.lit(int(lab)).alias("label"), F.array(*[F.lit(float(v)) for v in w]).alias("weights"),
                              F.lit(float(b)).alias("intercept")) for lab, w, b in entries])


def mlp_predictor(models: dict, p: PerceptronParams, n_features: int):
    """A mapInPandas function predicting rows (batch_id, row_id, x, label) with their batch's weights."""
    nw = p.n_weights()

    def run(batches):
        for pdf in batches:
            pred = np.zeros(len(pdf), dtype=np.int32)
            for b, idx in pdf.groupby("batch_id").groups.items():
                sub = pdf.loc[idx]
                x = np.array(sub["x"].tolist(), dtype=float).reshape(len(sub), n_features)
                w = models.value[int(b)][:nw]
                pred[pdf.index.get_indexer(idx)] = mlp_predict(w, x, p)
            yield pd.DataFrame({"batch_id": pdf["batch_id"], "row_id": pdf["row_id"], "label": pdf["label"],
                                "prediction": pred})
    return run
