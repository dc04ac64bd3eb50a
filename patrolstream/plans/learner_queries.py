"""Incrementally trained linear SVM and multilayer perceptron over the incident batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.functions.dictionaries import decode_label
from patrolstream.operators import features as feat_ops
from patrolstream.operators import learners as ln
from patrolstream.operators import metrics
from patrolstream.operators import split as split_ops
from patrolstream.operators.small import MODEL_TABLE_LIMIT, join_small
from patrolstream.plans import common
from patrolstream.session import fresh_workspace
from patrolstream.sources import tables

SVM_FEATURES = feat_ops.MODEL_FEATURES["svm"]
MLP_FEATURES = feat_ops.MODEL_FEATURES["mlp"]
N_CLASSES = 39
SVM_SEED = 20
MLP_SEED = 1


def training_table(spark: SparkSession, data_dir: str, features: list[str], path: str | None = None) -> DataFrame:
    """Training rows (batch_id, row_id, x, label) written partitioned by batch_id and read back."""
    train = split_ops.training_rows(common.split_table(spark, data_dir)).select(
        "batch_id", "row_id", F.array(*[F.col(c).cast("double") for c in features]).alias("x"), "label")
    target = path or fresh_workspace(spark, "training_rows")
    return tables.write_table(train, target, ["batch_id"])


def run_batches(train: DataFrame, batch_ids: list[int], state: np.ndarray, update, n_features: int, seed: int,
                rows_per_shard: int = ln.DEFAULT_ROWS_PER_SHARD) -> Iterator[tuple[int, np.ndarray]]:
    """Apply one sharded pass per batch, in order; yields the state after every batch."""
    counts = {int(r["batch_id"]): int(r["n"]) for r in train.groupBy("batch_id").count().withColumnRenamed(
        "count", "n").collect()}
    for b in batch_ids:
        rows = train.where(F.col("batch_id") == F.lit(b))
        state = ln.sharded_pass(rows, counts.get(b, 0), state, update, n_features, seed + b, rows_per_shard)
        yield b, state


def _batch_ids(spark: SparkSession, data_dir: str) -> list[int]:
    return [int(r[0]) for r in common.batch_ids(spark, data_dir).orderBy("batch_id").collect()]


def svm_states(spark: SparkSession, data_dir: str):
    p = ln.LinearSVMParams(len(SVM_FEATURES), N_CLASSES, averaged=True)
    train = training_table(spark, data_dir, SVM_FEATURES)
    states = run_batches(train, _batch_ids(spark, data_dir), ln.svm_initial(p),
                         lambda s, x, y: ln.svm_epoch(s, x, y, p), len(SVM_FEATURES), SVM_SEED)
    return p, list(states)


def _svm_rows(p, states) -> list:
    return [(b, lab, w, c) for b, s in states for lab, w, c in ln.svm_model_entries(s, p)]


SVM_STATE_SCHEMA = "batch_id bigint, label int, weights array<double>, intercept double"


def svm_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest linear SVM weights and intercepts after every batch."""
    p, states = svm_states(spark, data_dir)
    state = spark.createDataFrame(_svm_rows(p, states), SVM_STATE_SCHEMA)
    return tables.write_table(state, fresh_workspace(spark, "svm_state"), ["batch_id"])


def svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's validation rows with the prediction of the SVM right after that batch."""
    p, states = svm_states(spark, data_dir)
    models = spark.createDataFrame(_svm_rows(p, states), SVM_STATE_SCHEMA).groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("label", "weights", "intercept"))).alias("model"))
    rows = split_ops.validation_rows(common.split_table(spark, data_dir))
    x = F.array(*[F.col(c).cast("double") for c in SVM_FEATURES])
    joined = join_small(rows, models, ["batch_id"], "inner", MODEL_TABLE_LIMIT)
    return joined.withColumn("prediction", ln.linear_best(F.col("model"), x)).drop("model")


def svm_accuracy_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy_by(svm_predictions(spark, data_dir))


def score_unlabeled_svm(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every unlabeled incident classified by the final linear SVM; predictions written as a table."""
    p, states = svm_states(spark, data_dir)
    entries = ln.svm_model_entries(states[-1][1], p) if states else []
    feats = feat_ops.features_for_unlabeled(tables.unlabeled_incidents(spark, data_dir),
                                            tables.police_districts(spark, data_dir))
    ok = F.lit(True)
    for c in SVM_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    x = F.array(*[F.col(c).cast("double") for c in SVM_FEATURES])
    pred = feats.withColumn("predicted_label", F.when(ok, ln.linear_best(ln.linear_model_literal(entries), x))
                            if entries else F.lit(None).cast("int"))
    named = decode_label(pred, tables.crime_categories(spark, data_dir), "predicted_label", "predicted_category")
    out = named.select("row_id", "predicted_label", "predicted_category")
    path = output_path or fresh_workspace(spark, "svm_scores")
    return tables.write_table(out, path)


def mlp_params(hidden=(100,), activation="tanh", solver="adam", alpha=0.0001, schedule="constant",
               learning_rate=0.001) -> ln.PerceptronParams:
    return ln.PerceptronParams(len(MLP_FEATURES), N_CLASSES, tuple(hidden), activation, solver, alpha,
                               learning_rate, schedule, seed=MLP_SEED)


def mlp_states(spark: SparkSession, data_dir: str):
    """The perceptron's settings and its state after each batch, one at a time."""
    p = mlp_params()
    train = training_table(spark, data_dir, MLP_FEATURES)
    states = run_batches(train, _batch_ids(spark, data_dir), ln.mlp_initial(p),
                         lambda s, x, y: ln.mlp_epoch(s, x, y, p), len(MLP_FEATURES), MLP_SEED)
    return p, states


def mlp_weight_rows(p: ln.PerceptronParams, batch_id: int, state: np.ndarray) -> pd.DataFrame:
    """(batch_id, layer, src, dst, weight, m, v, step) of one state; src -1 is the bias."""
    nw = p.n_weights()
    frames, pos = [], 0
    for layer, (a, b) in enumerate(zip(p.sizes[:-1], p.sizes[1:])):
        size = (a + 1) * b
        src = np.repeat(np.arange(-1, a), b)
        dst = np.tile(np.arange(b), a + 1)
        sl = slice(pos, pos + size)
        frames.append(pd.DataFrame({
            "batch_id": np.int64(batch_id), "layer": np.int32(layer), "src": src.astype(np.int32),
            "dst": dst.astype(np.int32), "weight": state[:nw][sl], "m": state[nw:2 * nw][sl],
            "v": state[2 * nw:3 * nw][sl], "step": np.int64(round(state[-1]))}))
        pos += size
    return pd.concat(frames, ignore_index=True)


MLP_STATE_SCHEMA = ("batch_id bigint, layer int, src int, dst int, weight double, m double, v double, "
                    "step bigint")


def mlp_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron weights after every batch (4339 per batch: 3-100-39 with biases).

    The saved state also holds the optimiser moments and step count of every weight.
    """
    p, states = mlp_states(spark, data_dir)
    pdf = pd.concat([mlp_weight_rows(p, b, s) for b, s in states], ignore_index=True)
    state = spark.createDataFrame(pdf, MLP_STATE_SCHEMA)
    saved = tables.write_table(state, fresh_workspace(spark, "mlp_state"), ["batch_id"])
    return saved.select("batch_id", "layer", "src", "dst", "weight")


def mlp_measured_by_batch(spark: SparkSession, data_dir: str, measure) -> list:
    """``measure(predictions)`` of every batch's validation rows; a batch is scored right after its update, so only its weights are sent.

    ``measure`` aggregates; its rows are collected.
    """
    rows = split_ops.validation_rows(common.split_table(spark, data_dir)).select(
        "batch_id", "row_id", F.array(*[F.col(c).cast("double") for c in MLP_FEATURES]).alias("x"), "label")
    rows = tables.write_table(rows, fresh_workspace(spark, "validation_rows"), ["batch_id"])
    p, states = mlp_states(spark, data_dir)
    measured = []
    for b, state in states:
        model = spark.sparkContext.broadcast({b: state[:p.n_weights()]})
        pred = rows.where(F.col("batch_id") == F.lit(b)).mapInPandas(
            ln.mlp_predictor(model, p, len(MLP_FEATURES)), "batch_id bigint, row_id bigint, label int, prediction int")
        measured += measure(pred).collect()
        model.destroy()
    return measured


def mlp_accuracy_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the perceptron right after each batch."""
    return spark.createDataFrame(mlp_measured_by_batch(spark, data_dir, metrics.accuracy_by),
                                 "batch_id bigint, n_validation bigint, n_correct bigint, accuracy double")
