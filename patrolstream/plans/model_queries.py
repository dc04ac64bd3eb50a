"""Jobs that compare classifiers: reports of all three, the best one's predictions, and tuning runs."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.functions.dictionaries import decode_label
from patrolstream.operators import features as feat_ops
from patrolstream.operators import metrics, tuning_runs
from patrolstream.operators import split as split_ops
from patrolstream.operators.small import collect_bounded
from patrolstream.operators.tuning import config_params
from patrolstream.plans import bayes_queries, common, learner_queries
from patrolstream.plans.tuning_queries import GRID_LIMIT
from patrolstream.session import fresh_workspace
from patrolstream.sources import tables
from patrolstream.sources.store import ModelStore, PartitionedLog
from patrolstream.streaming import models as mdl

log = logging.getLogger(__name__)
CONFUSION_SCHEMA = "batch_id bigint, label int, prediction int, n bigint, model string"


def classifier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every label for naive Bayes, SVM and perceptron after each batch, with averages."""
    path = fresh_workspace(spark, "confusion")
    found = {"nb": bayes_queries.confusion_matrix(spark, data_dir),
             "svm": metrics.confusion_counts(learner_queries.svm_predictions(spark, data_dir)),
             "mlp": spark.createDataFrame(learner_queries.mlp_measured_by_batch(spark, data_dir, metrics.confusion_counts),
                                          "batch_id bigint, label int, prediction int, n bigint")}
    for model, counts in found.items():
        counts.select("batch_id", "label", "prediction", "n").write.parquet(f"{path}/model={model}")
    confusion = spark.read.schema(CONFUSION_SCHEMA).parquet(path)
    return metrics.full_report(confusion, common.label_codes(spark, data_dir), ["model", "batch_id"])


def final_models(spark: SparkSession, data_dir: str) -> dict:
    """The three classifiers as they are after the last batch."""
    nb, svm, mlp = mdl.NaiveBayesState(), mdl.LinearSVMState(), mdl.PerceptronState()

    def train_nb() -> None:
        history = bayes_queries.nb_update(spark, data_dir)
        nb.load(history.where(F.col("batch_id") == history.agg(F.max("batch_id")).first()[0]))

    def train_svm() -> None:
        for _, state in learner_queries.svm_states(spark, data_dir)[1]:
            svm.params = state

    def train_mlp() -> None:
        for _, state in learner_queries.mlp_states(spark, data_dir)[1]:
            mlp.state = state

    # Each model learns batch after batch, so only different models can share the cluster.
    with ThreadPoolExecutor(max_workers=3) as pool:
        for trained in [pool.submit(train) for train in (train_svm, train_mlp, train_nb)]:
            trained.result()
    return {"mlp": mlp, "nb": nb, "svm": svm}


def score_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabeled incidents classified by whichever of three classifiers is right most often on all held-out incidents.

    The accuracy of each model, and the share of the most frequent label, are logged and written beside the predictions.
    """
    models, root = final_models(spark, data_dir), fresh_workspace(spark, "best_model")
    held_out = tables.write_table(split_ops.validation_rows(common.split_table(spark, data_dir)), f"{root}/held_out")
    rows, most = held_out.count(), held_out.groupBy("label").count().agg(F.max("count")).first()[0]
    accuracies = [(name, mdl.accuracy_of(model, held_out)[1] / max(rows, 1)) for name, model in models.items()]
    best, _ = max(accuracies, key=lambda a: a[1])  # of equal ones the first by name
    report = accuracies + [("most frequent label", (most or 0) / max(rows, 1))]
    log.info("held-out accuracy over %s rows: %s; chosen: %s", rows, report, best)
    spark.createDataFrame(report, "model string, accuracy double").write.parquet(f"{root}/accuracies")

    feats = feat_ops.features_for_unlabeled(tables.unlabeled_incidents(spark, data_dir), tables.police_districts(spark, data_dir))
    complete = split_ops.is_complete(label=None)
    predicted = models[best].predict(feats.where(complete).withColumn("label", F.lit(None).cast("int"))).select(
        "row_id", F.col("prediction").alias("predicted_label"))
    every = predicted.unionByName(feats.where(~complete).select("row_id", F.lit(None).cast("int").alias("predicted_label")))
    named = decode_label(every, tables.crime_categories(spark, data_dir), "predicted_label", "predicted_category")
    return tables.write_table(named.select("row_id", F.lit(best).alias("model"), "predicted_label", "predicted_category"),
                              f"{root}/predictions")


def mlp_tuning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of every perceptron configuration after each batch: one training run, and one log, per configuration."""
    grid = collect_bounded(tables.mlp_grid(spark, data_dir), GRID_LIMIT)
    if grid is None:
        raise ValueError(f"tuning grid exceeds {GRID_LIMIT} configurations")
    root, features = fresh_workspace(spark, "tuning_runs"), learner_queries.MLP_FEATURES
    rows = tables.write_table(common.split_table(spark, data_dir).where("complete").select(
        "batch_id", "row_id", F.array(*[F.col(c).cast("double") for c in features]).alias("x"), "label", "is_validation"),
        f"{root}/rows", ["batch_id"])
    counts = rows.groupBy("batch_id").agg(F.count_if(~F.col("is_validation")).alias("n")).orderBy("batch_id").collect()
    runs = {r.config_id: tuning_runs.new_run(config_params(r.asDict(), len(features), learner_queries.N_CLASSES)) for r in grid}
    store, scores = ModelStore(spark, f"{root}/models"), []
    for batch_id, n in counts:
        batch = rows.where(F.col("batch_id") == batch_id)
        runs = tuning_runs.advance(batch.where(~F.col("is_validation")), n, runs, learner_queries.MLP_SEED + batch_id)
        states = [(c, r.settings.learning_rate, r.best_loss, r.state.tolist()) for c, r in runs.items()]
        store.save("tuning", "mlp", batch_id, spark.createDataFrame(
            states, "config_id int, learning_rate double, best_loss double, state array<double>"))
        store.commit("tuning", batch_id)
        scores += [(f"config-{c}", "mlp", c, batch_id, n_rows, correct, correct / n_rows)
                   for c, n_rows, correct in tuning_runs.score(batch.where("is_validation"), runs)]
    metric_log = PartitionedLog(spark, f"{root}/metric_log")
    logged = spark.createDataFrame(scores, "run_id string, model string, config_id int, batch_id bigint, n_validation bigint, "
                                           "n_correct bigint, accuracy double")
    if scores:
        metric_log.write(logged)
        logged = metric_log.read()
    return logged.select("config_id", "batch_id", "n_validation", "n_correct", "accuracy")
