"""Naive Bayes jobs over the landed incidents: state by batch, holdout predictions and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.operators import bayes, metrics
from patrolstream.operators import split as split_ops
from patrolstream.plans import common


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training/validation flag and completeness flag per distinct record."""
    return common.split_table(spark, data_dir).select("row_id", "batch_id", "complete", "is_validation")


def _state(spark: SparkSession, data_dir: str, split: DataFrame) -> DataFrame:
    stats = bayes.batch_label_stats(split_ops.training_rows(split))
    return bayes.running_state(stats, common.batch_ids(spark, data_dir), common.label_codes(spark, data_dir))


def nb_update(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Naive Bayes state (per-label count and feature sums) after every batch, saved partitioned by batch."""
    from patrolstream.session import fresh_workspace
    from patrolstream.sources import tables
    split = common.split_table(spark, data_dir)
    state = _state(spark, data_dir, split).select("batch_id", "label", "n", "feature_sums")
    return tables.write_table(state, output_path or fresh_workspace(spark, "nb_state"), ["batch_id"])


def nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    split = common.split_table(spark, data_dir)
    models = bayes.model_entries(_state(spark, data_dir, split))
    rows = split_ops.validation_rows(split)
    return bayes.predict_by_batch(rows, models).select("batch_id", "row_id", "label", "prediction")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's validation rows predicted by the state just updated on that batch."""
    return nb_predictions(spark, data_dir)


def nb_accuracy_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of incrementally trained naive Bayes right after each batch."""
    return metrics.accuracy_by(nb_predictions(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct naive Bayes validation predictions over all batches."""
    return metrics.overall_accuracy(nb_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(nb_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(metrics.confusion_counts(nb_predictions(spark, data_dir)))


def cumulative_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cumulative_accuracy(metrics.accuracy_by(nb_predictions(spark, data_dir)))


def final_model_entries(spark: SparkSession, data_dir: str):
    """The naive Bayes model after the last batch, collected (one entry per label)."""
    split = common.split_table(spark, data_dir)
    state = _state(spark, data_dir, split)
    last = state.agg(F.max("batch_id")).first()[0]
    if last is None:
        return []
    entries = bayes.model_entries(state.where(F.col("batch_id") == last), key_cols=())
    return entries.first()["model"]


def _score_unlabeled(spark: SparkSession, data_dir: str, bounds, require_non_negative: bool,
                     output_path: str | None, kind: str) -> DataFrame:
    from patrolstream.functions.dictionaries import decode_label
    from patrolstream.operators import features as feat_ops
    from patrolstream.session import fresh_workspace
    from patrolstream.sources import tables

    entries = final_model_entries(spark, data_dir)
    feats = feat_ops.features_for_unlabeled(tables.unlabeled_incidents(spark, data_dir),
                                            tables.police_districts(spark, data_dir), bounds)
    scored = bayes.predict_with_model(feats, entries) if entries else feats.withColumn(
        "prediction", F.lit(None).cast("int"))
    if require_non_negative:
        negative = F.lit(False)
        for c in bayes.NB_FEATURES:
            negative = negative | (F.col(c) < 0)
        scored = scored.withColumn("prediction", F.when(~negative, F.col("prediction")))
    named = decode_label(scored.withColumnRenamed("prediction", "predicted_label"),
                         tables.crime_categories(spark, data_dir), "predicted_label", "predicted_category")
    out = named.select("row_id", "predicted_label", "predicted_category")
    path = output_path or fresh_workspace(spark, kind)
    return tables.write_table(out, path)


def score_unlabeled(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Unlabeled incidents classified by the final naive Bayes model, scaled by their own range."""
    return _score_unlabeled(spark, data_dir, None, False, output_path, "nb_scores")


def score_with_fixed_bounds(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Unlabeled incidents classified with coordinates scaled by the bounds of all training incidents."""
    from patrolstream.operators import features as feat_ops
    from patrolstream.sources import tables
    bounds = feat_ops.coordinate_bounds(tables.incidents(spark, data_dir, ["x", "y"]), group_cols=())
    return _score_unlabeled(spark, data_dir, bounds, True, output_path, "nb_fixed_scores")
