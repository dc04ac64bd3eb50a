"""Learners checked by brute force, held-out accuracy and the laws of their outputs."""

import numpy as np
from pyspark.sql import functions as F

from patrolstream.operators import learners
from patrolstream.operators import split as split_ops
from patrolstream.plans import bayes_queries, cluster_queries, common, learner_queries


def _brute_force_kmeans(spark, data_dir):
    seeds = cluster_queries.seed_centres(spark, data_dir)
    train = split_ops.training_rows(common.split_table(spark, data_dir)).select(
        "batch_id", "district_code", "x_scaled", "y_scaled", "hour").toPandas()
    centres = np.array(seeds, dtype=float)
    weights = np.zeros(len(seeds))
    out = {}
    for b in sorted(r[0] for r in common.batch_ids(spark, data_dir).collect()):
        pts = train[train.batch_id == b][["district_code", "x_scaled", "y_scaled", "hour"]].to_numpy(float)
        if len(pts):
            d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            near = d.argmin(axis=1)
            for k in range(len(centres)):
                sel = pts[near == k]
                if len(sel):
                    centres[k] = (weights[k] * centres[k] + sel.sum(axis=0)) / (weights[k] + len(sel))
                    weights[k] += len(sel)
        for k in range(len(centres)):
            out[(b, k)] = (int(weights[k]), centres[k].copy())
    return out


def test_kmeans_matches_brute_force(spark, sf0001):
    want = _brute_force_kmeans(spark, sf0001)
    got = cluster_queries.kmeans_update(spark, sf0001).collect()
    assert len(got) == len(want)
    for r in got:
        w, c = want[(r["batch_id"], r["cluster"])]
        assert r["weight"] == w and np.allclose(r["center"], c, rtol=1e-9, atol=1e-9)


def test_validation_rows_go_to_the_nearest_centre(spark, sf0001):
    centres = _brute_force_kmeans(spark, sf0001)
    features = ["district_code", "x_scaled", "y_scaled", "hour"]
    rows = split_ops.validation_rows(common.split_table(spark, sf0001)).select("batch_id", "row_id", *features).collect()
    got = {(r["batch_id"], r["row_id"]): r for r in cluster_queries.assign_cluster(spark, sf0001).collect()}
    assert len(got) == len(rows) > 0
    n_clusters = 1 + max(k for _, k in centres)
    for r in rows:
        point = np.array([r[c] for c in features], dtype=float)
        away = [((point - centres[(r["batch_id"], k)][1]) ** 2).sum() for k in range(n_clusters)]
        found = got[(r["batch_id"], r["row_id"])]
        assert np.isclose(found["distance_sq"], min(away)) and np.isclose(away[found["cluster"]], min(away))


def test_centroid_drift_and_profile_laws(spark, sf0001):
    drift = cluster_queries.centroid_drift(spark, sf0001)
    assert drift.where(F.col("shift") < 0).count() == 0
    assert drift.where((F.col("added") == 0) & (F.col("shift") != 0)).count() == 0
    prof = cluster_queries.cluster_label_profile(spark, sf0001)
    sums = prof.groupBy("cluster").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_classifiers_beat_the_most_frequent_label_on_holdout(spark, sf001):
    held_out = split_ops.validation_rows(common.split_table(spark, sf001)).groupBy("label").count()
    most, total = held_out.agg(F.max("count"), F.sum("count")).first()
    nb = bayes_queries.nb_accuracy_by_batch(spark, sf001)
    ref = {r["batch_id"]: r["n_validation"] for r in nb.collect()}
    # The perceptron starts from random weights and takes only a few steps in a batch, so its first 20 batches only warm up.
    for q, warm_up in ((learner_queries.svm_accuracy_by_batch, 0), (learner_queries.mlp_accuracy_by_batch, 20)):
        rows = q(spark, sf001).orderBy("batch_id").collect()
        assert {r["batch_id"]: r["n_validation"] for r in rows} == ref
        rows = rows[warm_up:]
        pooled = sum(r["n_correct"] for r in rows) / sum(r["n_validation"] for r in rows)
        assert pooled > 1.2 * most / total


def test_svm_state_shape_and_scoring(spark, sf0001):
    state = learner_queries.svm_update(spark, sf0001)
    n_batches = common.batch_ids(spark, sf0001).count()
    assert state.count() == 39 * n_batches
    assert state.where(F.size("weights") != 4).count() == 0
    scored = learner_queries.score_unlabeled_svm(spark, sf0001)
    bad = scored.where(F.col("predicted_label").isNotNull() & ~F.col("predicted_label").between(1, 39))
    assert bad.count() == 0


def test_mlp_scoring_sends_the_weights_of_one_batch_at_a_time(spark, sf0001, monkeypatch):
    p, states = learner_queries.mlp_states(spark, sf0001)
    states = dict(states)
    sent, predictor = [], learners.mlp_predictor

    def noted(models, *args):
        sent.append({b: len(w) for b, w in models.value.items()})
        return predictor(models, *args)

    monkeypatch.setattr(learners, "mlp_predictor", noted)
    got = {r["batch_id"]: (r["n_validation"], r["n_correct"])
           for r in learner_queries.mlp_accuracy_by_batch(spark, sf0001).collect()}
    assert sent == [{b: p.n_weights()} for b in states]
    rows = split_ops.validation_rows(common.split_table(spark, sf0001)).toPandas()
    want = {}
    for b, own in rows.groupby("batch_id"):
        x = own[learner_queries.MLP_FEATURES].to_numpy(float)
        right = learners.mlp_predict(states[b][:p.n_weights()], x, p) == own["label"].to_numpy()
        want[b] = (len(own), int(right.sum()))
    assert got == want


def test_mlp_state_has_all_weights(spark, sf0001):
    state = learner_queries.mlp_update(spark, sf0001)
    per = state.groupBy("batch_id").count().collect()
    assert per and all(r["count"] == 4339 for r in per)
