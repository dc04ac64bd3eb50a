"""Incremental multinomial naive Bayes as additive per-label statistics.

The model after batch ``b`` is, for every label, the number of training rows and the four
feature sums over all batches up to ``b``. Per-batch statistics are one partial-aggregated
``groupBy(batch_id, label)``; the running state is a window over the small batch-by-label
grid, filled densely so a label missing from one batch keeps its counts.

Scoring: for each label c with n_c > 0,
``score_c = ln(n_c / N) + sum_j x_j ln((S_cj + alpha) / (sum_j S_cj + alpha d))``; the prediction
is the highest score, ties to the lowest label. The model is a 39-element array per batch, so
scoring is a broadcast join followed by JVM-side higher-order functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstream.operators.small import MODEL_TABLE_LIMIT, join_small

NB_FEATURES = ["district_code", "x_scaled", "y_scaled", "hour"]
DEFAULT_ALPHA = 0.01


def batch_label_stats(train: DataFrame, features=NB_FEATURES) -> DataFrame:
    """(batch_id, label, n, s0..s{d-1}) over the training rows of each batch."""
    return train.groupBy("batch_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).cast("double")).alias(f"s{j}") for j, c in enumerate(features)])


def label_grid(batch_ids: DataFrame, labels: list[int]) -> DataFrame:
    """Every batch id paired with every label code."""
    return batch_ids.select("batch_id", F.explode(F.array(*[F.lit(int(v)) for v in labels])).alias("label"))


def running_state(stats: DataFrame, batch_ids: DataFrame, labels: list[int], n_features: int = 4) -> DataFrame:
    """State after each batch: (batch_id, label, n, feature_sums) summed over all batches so far."""
    grid = label_grid(batch_ids, labels).join(stats, ["batch_id", "label"], "left")
    w = Window.partitionBy("label").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(
        "batch_id", F.col("label").cast("int").alias("label"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("long").alias("n"),
        F.array(*[F.sum(F.coalesce(F.col(f"s{j}"), F.lit(0.0))).over(w) for j in range(n_features)]
                ).alias("feature_sums"))


def model_entries(state: DataFrame, alpha: float = DEFAULT_ALPHA, key_cols=("batch_id",)) -> DataFrame:
    """Per key, an array of (label, n, log_prior, log_theta) sorted by label."""
    total_n = F.sum("n").over(Window.partitionBy(*key_cols)) if key_cols else F.sum("n").over(Window.partitionBy())
    with_prior = state.withColumn("_total", total_n)
    d = F.size("feature_sums")
    total_s = F.aggregate("feature_sums", F.lit(0.0), lambda a, b: a + b)
    entry = F.struct(
        F.col("label").alias("label"), F.col("n").alias("n"),
        F.when(F.col("n") > 0, F.ln(F.col("n") / F.col("_total"))).alias("log_prior"),
        F.transform("feature_sums", lambda s: F.ln((s + F.lit(alpha)) / (total_s + F.lit(alpha) * d))
                    ).alias("log_theta"))
    if key_cols:
        return with_prior.groupBy(*key_cols).agg(F.array_sort(F.collect_list(entry)).alias("model"))
    return with_prior.agg(F.array_sort(F.collect_list(entry)).alias("model"))


def best_label(model: Column, x: Column) -> Column:
    """Highest-scoring label with n > 0 for feature array ``x``; ties go to the lowest label."""
    def score(m):
        return m["log_prior"] + F.aggregate(F.zip_with(m["log_theta"], x, lambda t, v: t * v),
                                            F.lit(0.0), lambda a, b: a + b)
    candidates = F.filter(model, lambda m: m["n"] > 0)
    best = F.array_max(F.transform(candidates, lambda m: F.struct(score(m).alias("score"),
                                                                   (-m["label"]).alias("neg_label"))))
    return (-best["neg_label"]).cast("int")


def predict_by_batch(rows: DataFrame, models: DataFrame, features=NB_FEATURES) -> DataFrame:
    """Add ``prediction`` to rows scored with the model of their own batch."""
    x = F.array(*[F.col(c).cast("double") for c in features])
    joined = join_small(rows, models, ["batch_id"], "left", MODEL_TABLE_LIMIT)
    return joined.withColumn("prediction", best_label(F.col("model"), x)).drop("model")


def model_literal(entries) -> Column:
    """A collected model array (rows of label, n, log_prior, log_theta) as a literal column."""
    items = []
    for e in entries:
        lp = e["log_prior"]
        items.append(F.struct(
            F.lit(int(e["label"])).alias("label"), F.lit(int(e["n"])).cast("long").alias("n"),
            F.lit(lp if lp is None or not math.isnan(lp) else None).cast("double").alias("log_prior"),
            F.array(*[F.lit(float(t)) for t in e["log_theta"]]).alias("log_theta")))
    return F.array(*items)


def predict_with_model(rows: DataFrame, entries, features=NB_FEATURES) -> DataFrame:
    """Score rows with one final model; the prediction is null when a feature is null or NaN."""
    x = F.array(*[F.col(c).cast("double") for c in features])
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return rows.withColumn("prediction", F.when(ok, best_label(model_literal(entries), x)))
