"""Finished models tested on later batches, compared with models updated by hand."""

from pyspark.sql import functions as F

from patrolstream.operators import split as split_ops
from patrolstream.operators import features as feat_ops
from patrolstream.plans import stream_queries
from patrolstream.sources import tables
from patrolstream.streaming import models as mdl
from patrolstream.streaming.wear import usual_label


def split_rows(spark, data_dir, incidents):
    return split_ops.with_split(feat_ops.build_features(
        incidents, tables.crime_categories(spark, data_dir), tables.police_districts(spark, data_dir))).cache()


def test_batches_are_predicted_before_they_are_learnt(spark, sf0001, tmp_path):
    first = split_rows(spark, sf0001, tables.incidents(spark, sf0001).where("batch_id >= 28"))
    later = tables.read_table(spark, sf0001, "later_incidents", tables.INCIDENT_COLUMNS).where("batch_id < 33")
    finished, by_hand = mdl.NaiveBayesState(), mdl.NaiveBayesState()
    for model in (finished, by_hand):
        model.update(split_ops.training_rows(first))
    label = usual_label(finished.n)
    test = stream_queries.predict_then_learn(spark, sf0001, str(tmp_path), {"nb": finished}, 29, later)
    found = {r.batch_id: (r.n, r.n_updated, r.n_frozen, r.n_baseline) for r in test.counts(label).collect()}

    expected, rows = {}, split_rows(spark, sf0001, later)
    for b in (30, 31, 32):
        batch = rows.where(F.col("batch_id") == b)
        complete = batch.where("complete")
        if complete.count():
            n, right = mdl.accuracy_of(by_hand, complete)
            expected[b] = (n, right, mdl.accuracy_of(finished, complete)[1], complete.where(F.col("label") == label).count())
        by_hand.update(split_ops.training_rows(batch))
    assert found == expected and found[30][1] == found[30][2]


def test_usual_label():
    assert usual_label({3: 5, 2: 5, 1: 4}) == 2
    assert usual_label({1: 0, 2: 0}) is None and usual_label({}) is None


def test_one_pass_predicts_as_each_classifier_does(spark, sf0001):
    rows = split_rows(spark, sf0001, tables.incidents(spark, sf0001).where("batch_id >= 25")).where("complete")
    models = {"untrained": mdl.NaiveBayesState(), "nb": mdl.NaiveBayesState(), "svm": mdl.LinearSVMState(), "mlp": mdl.PerceptronState()}
    models["nb"].update(rows)
    for name in ("svm", "mlp"):
        models[name].update(rows, rows.count(), 1)
    together = {(r.name, r.row_id): r.prediction for r in mdl.predict_all(models, rows).collect()}
    alone = {(name, r.row_id): r.prediction for name, model in models.items() for r in model.predict(rows).collect()}
    assert together == alone
    assert mdl.count_right(models, rows) == {name: mdl.accuracy_of(model, rows)[1] for name, model in models.items()}
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("one-pass", "all classifiers")
    try:
        mdl.count_right(models, rows)
        assert len(jobs.getJobIdsForGroup("one-pass")) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
