"""Evaluation of (label, prediction) rows: accuracy, confusion counts and per-class reports.

Everything here aggregates prediction rows with partial aggregation first; the later steps
work on tables of at most batches x labels x labels rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _correct():
    return F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)


def accuracy_by(pred: DataFrame, key_cols=("batch_id",)) -> DataFrame:
    """(keys, n_validation, n_correct, accuracy) per key."""
    agg = pred.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n_validation"),
                                      F.sum(_correct()).cast("long").alias("n_correct"))
    return agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_validation")))


def overall_accuracy(pred: DataFrame) -> DataFrame:
    """One row: n_validation, n_correct, accuracy (null when there are no rows)."""
    agg = pred.agg(F.count(F.lit(1)).alias("n_validation"),
                   F.coalesce(F.sum(_correct()), F.lit(0)).cast("long").alias("n_correct"))
    return agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_validation")))


def cumulative_accuracy(per_batch: DataFrame) -> DataFrame:
    """Running totals of validation rows and correct predictions through each batch."""
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_batch.select("batch_id", F.sum("n_validation").over(w).cast("long").alias("n_validation"),
                           F.sum("n_correct").over(w).cast("long").alias("n_correct"))
    return out.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_validation")))


def confusion_counts(pred: DataFrame, key_cols=("batch_id",)) -> DataFrame:
    """(keys, label, prediction, n) for every pair that occurs; truth first, prediction second."""
    return pred.groupBy(*key_cols, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def classification_report(confusion: DataFrame, key_cols=("batch_id",)) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus 'macro avg' and 'weighted avg' rows.

    Classes are the labels seen as truth or prediction under each key; any 0/0 is 0.
    """
    keys = list(key_cols)
    truth = confusion.groupBy(*keys, F.col("label").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = confusion.groupBy(*keys, F.col("prediction").alias("cls")).agg(F.sum("n").alias("n_pred"))
    per_class = truth.join(predicted, keys + ["cls"], "full_outer").select(
        *keys, "cls",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("tp", F.lit(0)).cast("double").alias("tp"),
        F.coalesce("n_pred", F.lit(0)).cast("double").alias("n_pred"))
    zero = F.lit(0.0)
    per_class = per_class.select(
        *keys, "cls", "support",
        F.coalesce(F.try_divide("tp", "n_pred"), zero).alias("precision"),
        F.coalesce(F.try_divide("tp", F.col("support").cast("double")), zero).alias("recall"))
    per_class = per_class.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")), zero))
    per_class = per_class.where(F.col("cls").isNotNull() | (F.col("support") > 0))
    classes = per_class.select(*keys, F.col("cls").cast("string").alias("class"),
                               "precision", "recall", "f1", "support")
    summary = per_class.groupBy(*keys).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("total"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    macro = summary.select(*keys, F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                           F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                           F.col("total").cast("long").alias("support"))
    weighted = summary.select(
        *keys, F.lit("weighted avg").alias("class"),
        F.coalesce(F.try_divide("wp", F.col("total").cast("double")), zero).alias("precision"),
        F.coalesce(F.try_divide("wr", F.col("total").cast("double")), zero).alias("recall"),
        F.coalesce(F.try_divide("wf", F.col("total").cast("double")), zero).alias("f1"),
        F.col("total").cast("long").alias("support"))
    return classes.unionByName(macro).unionByName(weighted)


def full_report(confusion: DataFrame, labels: list[int], key_cols: list[str]) -> DataFrame:
    """Precision, recall, F1, support and predictions of every label under each key, absent ones included.

    'macro avg' is over the labels that are seen as truth or prediction, 'weighted avg' is by support; any 0/0 is 0.
    """
    sides = F.explode(F.array(
        F.struct(F.col("label").alias("code"), F.col("n").alias("support"), F.lit(0).cast("long").alias("n_predicted")),
        F.struct(F.col("prediction").alias("code"), F.lit(0).cast("long").alias("support"), F.col("n").alias("n_predicted"))))
    hit = F.when((F.col("label") == F.col("prediction")) & (F.col("side.support") > 0), F.col("n")).otherwise(0)
    seen = confusion.select(*key_cols, "label", "prediction", "n", sides.alias("side")).select(
        *key_cols, "side.*", hit.alias("hits"))
    absent = confusion.select(*key_cols).distinct().select(*key_cols, F.explode(F.array(*[F.lit(c) for c in labels])).alias("code"), *[
        F.lit(0).cast("long").alias(c) for c in ("support", "n_predicted", "hits")])
    sums = seen.where("code is not null").unionByName(absent).groupBy(*key_cols, "code").agg(
        *[F.sum(c).alias(c) for c in ("support", "n_predicted", "hits")])

    def share(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    per_label = sums.withColumn("precision", share(F.col("hits"), F.col("n_predicted"))).withColumn(
        "recall", share(F.col("hits"), F.col("support"))).withColumn(
        "f1", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    measures, rows = ["precision", "recall", "f1"], F.sum("support")
    occurs = (F.col("support") > 0) | (F.col("n_predicted") > 0)
    macro = per_label.groupBy(*key_cols).agg(F.lit("macro avg").alias("class"), *[
        F.avg(F.when(occurs, F.col(m))).alias(m) for m in measures], rows.alias("support"), rows.alias("n_predicted"))
    weighted = per_label.groupBy(*key_cols).agg(F.lit("weighted avg").alias("class"), *[
        share(F.sum(F.col(m) * F.col("support")), rows).alias(m) for m in measures], rows.alias("support"), rows.alias("n_predicted"))
    columns = [*key_cols, "class", *measures, "support", "n_predicted"]
    return per_label.withColumn("class", F.col("code").cast("string")).select(columns).unionByName(
        macro.select(columns)).unionByName(weighted.select(columns))
