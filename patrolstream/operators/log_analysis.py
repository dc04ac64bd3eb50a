"""Summaries of logged accuracy series: learning curves, per-run summaries, model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learning_curves(lines: DataFrame) -> DataFrame:
    """Per model and batch number: runs with a value there, and mean, min and max accuracy."""
    return lines.groupBy("model", F.col("line_no").alias("batch")).agg(
        F.count("accuracy").alias("n_runs"), F.avg("accuracy").alias("mean_accuracy"),
        F.min("accuracy").alias("min_accuracy"), F.max("accuracy").alias("max_accuracy"))


def run_summary(lines: DataFrame) -> DataFrame:
    """Per file: line and value counts, first, last and best accuracy and the first batch of the best."""
    acc = F.col("accuracy")
    has = acc.isNotNull()
    agg = lines.groupBy("path", "run", "model").agg(
        F.count("line_no").cast("int").alias("n_lines"),
        F.count(acc).cast("int").alias("n_values"),
        F.min(F.when(has, F.struct("line_no", "accuracy"))).alias("_first"),
        F.max(F.when(has, F.struct("line_no", "accuracy"))).alias("_last"),
        F.max(F.when(has, F.struct(acc.alias("a"), (-F.col("line_no")).alias("neg_line")))).alias("_best"))
    return agg.select(
        "run", "model", "n_lines", "n_values",
        F.col("_first.accuracy").alias("first_accuracy"), F.col("_last.accuracy").alias("last_accuracy"),
        F.col("_best.a").alias("best_accuracy"), (-F.col("_best.neg_line")).cast("int").alias("best_batch"))


def best_model_per_batch(lines: DataFrame) -> DataFrame:
    """Per run and batch with any value: the best model (ties to the first name), its value, models compared."""
    valued = lines.where(F.col("accuracy").isNotNull())
    agg = valued.groupBy("run", F.col("line_no").alias("batch")).agg(
        F.min(F.struct((-F.col("accuracy")).alias("neg_acc"), F.col("model"))).alias("_best"),
        F.count(F.lit(1)).cast("int").alias("n_models"))
    return agg.select("run", "batch", F.col("_best.model").alias("best_model"),
                      (-F.col("_best.neg_acc")).alias("best_accuracy"), "n_models")


def aligned_runs(lines: DataFrame, max_batches: int) -> DataFrame:
    """(run, batch, accuracy) for batches 1..max_batches of every run; missing batches are null."""
    runs = lines.select("run").distinct()
    grid = runs.select("run", F.explode(F.sequence(F.lit(1), F.lit(max(int(max_batches), 1)))).alias("batch")).where(
        F.col("batch") <= max_batches)
    values = lines.select("run", F.col("line_no").alias("batch"), "accuracy")
    return grid.join(values, ["run", "batch"], "left").select("run", F.col("batch").cast("int"), "accuracy")
