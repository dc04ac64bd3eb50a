"""Comparing models: drift between batches, reports, the best model's choice and tuning runs."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from patrolstream.operators import drift, metrics, tuning_runs
from patrolstream.operators import learners as ln
from patrolstream.plans import bayes_queries, common, feature_queries, model_queries, stream_queries
from patrolstream.plans.sql_features import FEATURE_DRIFT_SQL
from patrolstream.sources import tables
from patrolstream.streaming.trainer import BatchTrainer
from tests.oracle import assert_same, duck, rows


def test_drift_by_hand(spark):
    bounds = spark.createDataFrame([(1, 0.0, 10.0, 0.0, 1.0), (3, 0.5, 10.0, None, 1.0), (4, 0.5, 12.0, 0.0, 1.0)],
                                   "batch_id long, x_min double, x_max double, y_min double, y_max double")
    shares = spark.createDataFrame([(1, 7, 0.5), (1, None, 0.5), (3, None, 0.25), (3, 8, 0.75), (4, 9, 1.0)],
                                   "batch_id long, label int, share double")
    out = {r.batch_id: tuple(r)[1:] for r in drift.batch_drift(bounds, shares).collect()}
    assert out == {1: (None, None, None, None, None, None, False), 3: (1, 0.5, 0.0, None, 0.0, 0.75, False),
                   4: (3, 0.0, 2.0, None, 0.0, 1.0, True)}


def test_drift_equals_sql(spark, sf0001):
    assert_same(feature_queries.feature_drift_by_batch(spark, sf0001), duck(sf0001), FEATURE_DRIFT_SQL)


def test_full_report_by_hand(spark):
    confusion = spark.createDataFrame([("nb", 1, 1, 3), ("nb", 1, 2, 1), ("nb", 2, 1, 2), ("nb", 3, 1, 1)],
                                      "model string, label int, prediction int, n long")
    out = {r["class"]: tuple(r)[2:] for r in metrics.full_report(confusion, [1, 2, 3, 4], ["model"]).collect()}
    f1 = 2 * 0.5 * 0.75 / 1.25
    assert {k: tuple(round(v, 9) for v in r) for k, r in out.items()} == {
        "1": (0.5, 0.75, 0.6, 4, 6), "2": (0.0, 0.0, 0.0, 2, 1), "3": (0.0, 0.0, 0.0, 1, 0), "4": (0.0, 0.0, 0.0, 0, 0),
        "macro avg": (round(0.5 / 3, 9), 0.25, round(f1 / 3, 9), 7, 7),
        "weighted avg": (round(2 / 7, 9), round(3 / 7, 9), round(4 * f1 / 7, 9), 7, 7)}


def test_reports_agree_with_accuracies(spark, sf0001):
    out = model_queries.classifier_reports(spark, sf0001).collect()
    sizes = Counter((r.model, r.batch_id) for r in out)
    assert set(sizes.values()) == {41} and {m for m, _ in sizes} == {"mlp", "nb", "svm"}
    support = defaultdict(set)
    for r in out:
        support[r.batch_id, r["class"]].add(r.support)
    assert all(len(s) == 1 for s in support.values())
    accuracy = {r.batch_id: r.accuracy for r in bayes_queries.nb_accuracy_by_batch(spark, sf0001).collect()}
    recall = {r.batch_id: r.recall for r in out if r.model == "nb" and r["class"] == "weighted avg"}
    assert rows(accuracy.items()) == rows(recall.items())


def test_best_model_scores_every_incident(spark, sf0001, caplog):
    with caplog.at_level("INFO", "patrolstream.plans.model_queries"):
        out = model_queries.score_with_best_model(spark, sf0001).collect()
    _, report, best = next(r.args for r in caplog.records)
    models = dict(report[:3])
    assert {r.model for r in out} == {best} and models[best] == max(models.values())
    missing = {r.row_id for r in bayes_queries.score_unlabeled(spark, sf0001).where("predicted_label is null").collect()}
    assert {r.row_id for r in out if r.predicted_label is None} == missing
    assert all((r.predicted_category is None) == (r.predicted_label is None) for r in out)


def settings(**changes):
    return replace(ln.PerceptronParams(2, 3, (5,)), **changes)


def test_runs_advance_as_if_alone(spark):
    rng = np.random.RandomState(1)
    data = [(i, rng.rand(2).tolist(), int(rng.randint(1, 4))) for i in range(300)]
    df = spark.createDataFrame(data, "row_id long, x array<double>, label int")
    runs = {c: tuning_runs.new_run(settings(activation=a, solver=s)) for c, (a, s) in enumerate(
        [(a, s) for a in ("tanh", "relu", "logistic") for s in ("adam", "sgd")] * 2)}
    assert len({r.state.tobytes() for r in runs.values()}) == 1
    for shard_rows in (1000, 100):
        after = tuning_runs.advance(df, len(data), runs, 3, shard_rows)
        for c, run in runs.items():
            alone = ln.sharded_pass(df, len(data), run.state, lambda s, x, y, p=run.settings: ln.mlp_epoch(s, x, y, p), 2, 3, shard_rows)
            assert np.allclose(after[c].state, alone)
    w, p = after[0].state[:after[0].settings.n_weights()], after[0].settings
    right = int((ln.mlp_predict(w, np.array([x for _, x, _ in data]), p) == np.array([y for *_, y in data])).sum())
    assert {c: (n, k) for c, n, k in tuning_runs.score(df, after)}[0] == (300, right)


def test_adaptive_rate_falls_when_loss_stalls():
    run = tuning_runs.new_run(settings(solver="sgd", schedule="adaptive"))
    better = run.after_batch(run.state, 2.0).after_batch(run.state, 1.5)
    assert better.settings.learning_rate == 0.001
    assert better.after_batch(run.state, 1.5).settings.learning_rate == 0.0002
    steady = tuning_runs.new_run(settings(solver="adam", schedule="adaptive")).after_batch(run.state, 1.0)
    assert steady.after_batch(run.state, 3.0).settings.learning_rate == 0.001


def test_runs_that_cannot_differ_are_trained_once():
    adam, sgd = ([tuning_runs.new_run(settings(solver=solver, schedule=s)) for s in ("constant", "adaptive")] for solver in ("adam", "sgd"))
    assert tuning_runs._alike(dict(enumerate(adam + sgd))) == {0: [0, 1], 2: [2, 3]}
    sgd = [run.after_batch(run.state, 1.0).after_batch(run.state, 1.0) for run in sgd]  # the adaptive rate has fallen
    assert tuning_runs._alike(dict(enumerate(adam + sgd))) == {0: [0, 1], 2: [2], 3: [3]}


def test_tuning_runs_share_their_validation_rows(spark, sf0001):
    out = model_queries.mlp_tuning_runs(spark, sf0001)
    counts = out.groupBy("batch_id").agg(F.count_distinct("n_validation").alias("sizes"), F.count(F.lit(1)).alias("runs")).collect()
    assert {(r.sizes, r.runs) for r in counts} == {(1, 32)}


def test_saved_models_read_only_the_rows_of_their_batch(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    for name in ("crime_categories", "police_districts", "kmeans_seeds"):
        tables.read_table(spark, sf0001, name).write.parquet(tables.table_path(folder, name))
    incidents = tables.incidents(spark, sf0001).where("batch_id < 2")
    # Made up for the test: some records come twice, and some have nothing but a number and a batch.
    twice = incidents.where("row_id % 5 = 0")
    bare = incidents.where("row_id % 7 = 0").select("batch_id", *[
        F.lit(None).cast(f.dataType).alias(f.name) if f.name != "row_id" else (-1 - F.col("row_id")).alias("row_id")
        for f in incidents.schema if f.name != "batch_id"])
    incidents.unionByName(twice).unionByName(bare).write.parquet(tables.table_path(folder, "incidents"))
    learn, scans, learnt = BatchTrainer.process, {}, []

    def process(self, feats, batch_id):
        scans[batch_id] = re.findall(r"PartitionFilters: \[(.*?)\]", feats._jdf.queryExecution().executedPlan().toString())
        learnt.extend(feats.collect())
        return learn(self, feats, batch_id)

    monkeypatch.setattr(BatchTrainer, "process", process)
    saved = stream_queries.model_save_resume(spark, folder).collect()
    assert all(filters and all(f"= {b})" in f for f in filters) for b, filters in scans.items())
    assert sorted(map(str, learnt)) == sorted(map(str, common.split_table(spark, folder).collect()))
    assert sorted(saved) == sorted((model, b, n) for b in (0, 1) for model, n in (("nb", 39), ("svm", 39), ("mlp", 4339), ("kmeans", 8)))
