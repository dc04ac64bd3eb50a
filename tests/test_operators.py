"""Hand-worked cases and properties of the learners, metrics and orderings."""

import numpy as np
from pyspark.sql import functions as F

from patrolstream.operators import bayes, correlation, kmeans, learners, metrics, ordering


def test_pearson_and_spearman_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (10.0, 4.0)], "f double, label double")
    p = correlation.pearson_with(df, ["f"]).first()
    s = correlation.spearman_with(df, ["f"]).first()
    a = correlation.approx_spearman_with(df, ["f"]).first()
    assert round(p["pearson"], 6) == 0.831261
    assert round(s["spearman"], 6) == 0.948683
    assert abs(a["spearman"] - s["spearman"]) < 0.02


def test_correlation_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0), (1.0, 2.0)], "f double, label double")
    assert correlation.pearson_with(df, ["f"]).first()["pearson"] is None
    assert correlation.spearman_with(df, ["f"]).first()["spearman"] is None


def test_first_row_per_label(spark):
    df = spark.createDataFrame([(3, 1, 0), (1, 1, 0), (2, 2, 0)], "row_id long, label int, batch_id long")
    got = sorted((r["label"], r["row_id"]) for r in
                 ordering.first_per_group(df, "label", ["row_id"], ["row_id"]).collect())
    assert got == [(1, 1), (2, 2)]


def test_linear_svm_hand_case():
    p = learners.LinearSVMParams(2, 1, alpha=0.1, eta=0.01)
    out = learners.svm_epoch(learners.svm_initial(p), np.array([[1.0, 2.0], [1.0, 2.0]]), np.array([1, 1]), p)
    assert np.allclose(out, [0.01999, 0.03998, 0.02])
    p.averaged = True
    mean = learners.svm_epoch(learners.svm_initial(p), np.array([[1.0, 2.0], [1.0, 2.0]]), np.array([1, 1]), p)
    assert np.allclose(mean, [0.014995, 0.02999, 0.015])


def test_naive_bayes_hand_case(spark):
    # Class 1: (2, 0), (1, 1), (3, 0). Class 2: (0, 4).
    rows = [(0, 1, 2.0, 0.0), (0, 1, 1.0, 1.0), (0, 1, 3.0, 0.0), (0, 2, 0.0, 4.0)]
    train = spark.createDataFrame(rows, "batch_id long, label int, a double, b double")
    stats = bayes.batch_label_stats(train, ["a", "b"])
    state = bayes.running_state(stats, train.select("batch_id").distinct(), [1, 2], 2)
    model = bayes.model_entries(state).first()["model"]
    by = {m["label"]: m for m in model}
    assert round(np.exp(by[1]["log_prior"]), 6) == 0.75
    assert [round(np.exp(t), 6) for t in by[1]["log_theta"]] == [0.856125, 0.143875]
    assert [round(np.exp(t), 6) for t in by[2]["log_theta"]] == [0.002488, 0.997512]


def test_kmeans_update_hand_case():
    centres, weights = kmeans.apply_step([[0.0], [10.0]], [2, 1], {0: (2, [3.0]), 1: (1, [8.0])})
    assert centres == [[0.75], [9.0]] and weights == [4, 2]


def test_kmeans_assignment_ties_to_lowest(spark):
    df = spark.createDataFrame([([5.0],), ([1.0],), ([8.0],)], "p array<double>")
    near = df.select(kmeans.nearest(F.col("p"), kmeans.centres_literal([[0.0], [10.0]]))["cluster"]).collect()
    assert [r[0] for r in near] == [0, 0, 1]


def test_accuracy_and_report_hand_case(spark):
    pred = spark.createDataFrame([(0, 1, 1), (0, 1, 1), (0, 1, 2), (0, 2, 2), (0, 3, 2)],
                                 "batch_id long, label int, prediction int")
    assert metrics.accuracy_by(pred).first()["accuracy"] == 0.6
    rep = {r["class"]: r for r in metrics.classification_report(metrics.confusion_counts(pred)).collect()}
    assert rep["1"]["precision"] == 1.0 and round(rep["2"]["precision"], 6) == round(1 / 3, 6)
    assert rep["3"]["precision"] == 0.0 and round(rep["1"]["recall"], 6) == round(2 / 3, 6)
    assert round(rep["macro avg"]["f1"], 6) == 0.433333 and round(rep["weighted avg"]["f1"], 6) == 0.58


def test_perceptron_gradient_matches_finite_differences():
    p = learners.PerceptronParams(3, 4, hidden=(5,), alpha=0.0, learning_rate=0.0, solver="adam", batch_size=10)
    state = learners.mlp_initial(p)
    nw = p.n_weights()
    rng = np.random.RandomState(0)
    x, y = rng.rand(6, 3), np.array([1, 2, 3, 4, 1, 2])

    def loss(w):
        prob = learners.mlp_forward(w, x, p)[-1]
        return -np.log(prob[np.arange(6), y - 1]).mean()

    # With a zero learning rate the first moment after one step is (1 - beta1) * gradient.
    after = learners.mlp_epoch(state, x, y, p)
    grad = after[nw:2 * nw] / (1 - p.beta1)
    w = state[:nw]
    for i in rng.choice(nw, 10, replace=False):
        e = np.zeros(nw)
        e[i] = 1e-6
        assert abs((loss(w + e) - loss(w - e)) / 2e-6 - grad[i]) < 1e-5


def test_bucketed_spearman_ignores_partitioning(spark):
    rows = [(float((i * 37) % 101) / 7.0, float(i % 13)) for i in range(3000)] + [(5.0, 1.0)] * 500
    df = spark.createDataFrame(rows, "f double, label double")
    a = correlation.approx_spearman_with(df.coalesce(1), ["f"]).first()
    b = correlation.approx_spearman_with(df.repartition(7), ["f"]).first()
    exact = correlation.spearman_with(df, ["f"]).first()
    assert a == b
    assert abs(a["spearman"] - exact["spearman"]) < 0.02


def test_bucketed_spearman_keeps_the_order_beside_far_values(spark):
    # Made-up values: 0 to 1 beside far placeholders, some of them much farther than others.
    near = [(i / 5000.0, float(i // 100)) for i in range(5000)]
    for far in ([999999.0], [1e9, -1e15, 1e300], [float("inf"), -1.7e308]):
        df = spark.createDataFrame(near + [(v, 60.0 if v > 0 else -1.0) for v in far], "f double, label double")
        exact, approx = correlation.spearman_with(df, ["f"]).first(), correlation.approx_spearman_with(df, ["f"]).first()
        assert exact["spearman"] > 0.99
        assert approx["n"] == exact["n"] == len(near) + len(far)
        assert abs(approx["spearman"] - exact["spearman"]) < 0.02


def test_bucketed_spearman_is_null_for_constant_and_missing_values(spark):
    df = spark.createDataFrame([(1.0, None, 1.0), (1.0, None, 2.0)], "f double, g double, label double")
    out = {r["feature"]: (r["n"], r["spearman"]) for r in correlation.approx_spearman_with(df, ["f", "g"]).collect()}
    assert out == {"f": (2, None), "g": (0, None)}
    empty = correlation.approx_spearman_with(df.where("label > 2"), ["f"]).first()
    assert (empty["n"], empty["spearman"]) == (0, None)
