"""Many perceptrons trained side by side, batch by batch, each from its own saved state.

The configurations are packed into a few groups, so a batch's rows are copied once per group and not once
per configuration; with many shards one group is enough to keep a cluster busy. Every group and shard of rows is one task that advances all of its models; shard models are averaged by
their row counts, as in the single perceptron's update.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstream.operators import learners as ln

# Rows of a batch are copied only while it has fewer shards than this.
TRAINING_TASKS = 24
MIN_IMPROVEMENT = 1e-4
TRAINED = "config_id int, n long, loss double, state array<double>"
SCORED = "config_id int, n long, correct long"


@dataclass
class TuningRun:
    """One configuration: its settings, weights with optimiser moments, and the least training loss so far."""
    settings: ln.PerceptronParams
    state: np.ndarray
    best_loss: float = math.inf

    def after_batch(self, state: np.ndarray, loss: float) -> TuningRun:
        """The run after one more batch. An adaptive rate falls to a fifth once the loss stops improving."""
        stalls = self.settings.solver == "sgd" and self.settings.schedule == "adaptive" and loss > self.best_loss - MIN_IMPROVEMENT
        rate = self.settings.learning_rate / (5 if stalls else 1)
        return TuningRun(replace(self.settings, learning_rate=rate), state, min(self.best_loss, loss))


def new_run(settings: ln.PerceptronParams) -> TuningRun:
    """An untrained run. First weights depend on the layers and the seed alone, so that settings can be compared."""
    return TuningRun(settings, ln.mlp_initial(replace(settings, activation="tanh")))


def _alike(runs: dict[int, TuningRun]) -> dict[int, list[int]]:
    """Runs of equal state and settings, by the first of them. A schedule acts only through the rate, so it may differ."""
    found: dict = {}
    for config_id, run in sorted(runs.items()):
        found.setdefault((repr(replace(run.settings, schedule="constant")), run.state.tobytes()), []).append(config_id)
    return {alike[0]: alike for alike in found.values()}


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.array(pdf["x"].tolist(), dtype=float)


def advance(rows: DataFrame, n_rows: int, runs: dict[int, TuningRun], seed: int,
            rows_per_shard: int = ln.DEFAULT_ROWS_PER_SHARD) -> dict[int, TuningRun]:
    """All runs after one pass over ``rows`` (row_id, x, label). Without rows nothing changes."""
    if not n_rows or not runs:
        return runs
    shards = math.ceil(n_rows / rows_per_shard)
    alike = _alike(runs)
    groups = min(len(alike), math.ceil(TRAINING_TASKS / shards))
    sent = rows.sparkSession.sparkContext.broadcast({c: runs[c] for c in alike})

    def train(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_order", "row_id"])
        labels, x, out = pdf["label"].to_numpy().astype(int), _matrix(pdf), []
        for config_id in sorted(sent.value)[int(key[0])::groups]:
            run = sent.value[config_id]
            state = ln.mlp_epoch(run.state, x, labels, run.settings)
            likely = ln.mlp_forward(state[:run.settings.n_weights()], x, run.settings)[-1][np.arange(len(x)), labels - 1]
            out.append((config_id, len(x), float(-np.log(np.maximum(likely, 1e-12)).mean()), state))
        return pd.DataFrame(out, columns=["config_id", "n", "loss", "state"])

    dealt = rows.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "row_id", "x", "label",
        F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(shards)).alias("shard"), F.xxhash64(F.lit(seed + 1), "row_id").alias("_order"))
    trained = dealt.groupBy("group", "shard").applyInPandas(train, TRAINED)
    if shards > 1:
        means = trained.select("config_id", "n", "loss", F.posexplode("state").alias("at", "value")).groupBy("config_id", "at").agg(
            *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("loss", "value")])
        trained = means.groupBy("config_id").agg(F.max("loss").alias("loss"), F.transform(
            F.array_sort(F.collect_list(F.struct("at", "value"))), lambda v: v["value"]).alias("state"))
    after = {c: runs[c].after_batch(np.array(r.state), r.loss) for r in trained.collect() for c in alike[r.config_id]}
    sent.destroy()
    return runs | after


def score(rows: DataFrame, runs: dict[int, TuningRun]) -> list[tuple[int, int, int]]:
    """(config_id, rows, correct predictions) of every run on ``rows`` (x, label)."""
    alike = _alike(runs)
    sent = rows.sparkSession.sparkContext.broadcast({c: runs[c] for c in alike})

    def count(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            labels, x = pdf["label"].to_numpy(), _matrix(pdf)
            out = [(c, len(pdf), int((ln.mlp_predict(r.state[:r.settings.n_weights()], x, r.settings) == labels).sum()))
                   for c, r in sent.value.items()]
            yield pd.DataFrame(out, columns=["config_id", "n", "correct"])

    counts = rows.select("x", "label").mapInPandas(count, SCORED).groupBy("config_id").agg(F.sum("n"), F.sum("correct")).collect()
    sent.destroy()
    return [(c, n, correct) for first, n, correct in counts for c in alike[first]]
