"""The four incremental models as small in-memory states with table forms.

A state is model-sized (naive Bayes 39 x 5 numbers, SVM 39 x 5, perceptron 4339 weights with
optimiser moments, k-means 8 x 5), so it lives on the driver between batches and is saved
as a table after every batch. All row-level work (statistics, shard passes, predictions)
runs on Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstream.operators import bayes
from patrolstream.operators import kmeans as km
from patrolstream.operators import learners as ln
from patrolstream.operators import metrics
from patrolstream.operators.small import local_table

N_CLASSES = 39
CLASSIFIER_FEATURES = {"nb": bayes.NB_FEATURES, "svm": ["district_code", "x_scaled", "y_scaled", "hour"],
                       "mlp": ["district_code", "x_scaled", "y_scaled"]}
KMEANS_FEATURES = km.KMEANS_FEATURES

NB_STATE_SCHEMA = "label int, n bigint, feature_sums array<double>"
SVM_STATE_SCHEMA = "label int, weights array<double>, intercept double"
MLP_STATE_SCHEMA = "layer int, src int, dst int, weight double, m double, v double, step bigint"
KMEANS_STATE_SCHEMA = "cluster int, weight bigint, center array<double>"


def _x(features) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in features])


def _accuracy_counts(pred: DataFrame) -> tuple[int, int]:
    row = metrics.overall_accuracy(pred).first()
    return int(row["n_validation"]), int(row["n_correct"])


class NaiveBayesState:
    name = "nb"

    def __init__(self, labels=range(1, N_CLASSES + 1), alpha: float = bayes.DEFAULT_ALPHA):
        self.alpha = alpha
        self.n = {int(c): 0 for c in labels}
        self.sums = {int(c): [0.0] * len(bayes.NB_FEATURES) for c in labels}

    def update(self, train: DataFrame) -> None:
        stats = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                           *[F.sum(F.col(c).cast("double")).alias(f"s{j}")
                                             for j, c in enumerate(bayes.NB_FEATURES)])
        for r in stats.collect():
            c = int(r["label"])
            self.n[c] = self.n.get(c, 0) + int(r["n"])
            old = self.sums.get(c, [0.0] * len(bayes.NB_FEATURES))
            self.sums[c] = [o + float(r[f"s{j}"]) for j, o in enumerate(old)]

    def entries(self) -> list[dict]:
        import math
        total = sum(self.n.values())
        out = []
        for c in sorted(self.n):
            s = self.sums[c]
            denom = sum(s) + self.alpha * len(s)
            out.append({"label": c, "n": self.n[c],
                        "log_prior": math.log(self.n[c] / total) if self.n[c] > 0 else None,
                        "log_theta": [math.log((v + self.alpha) / denom) for v in s]})
        return out

    def predict(self, rows: DataFrame) -> DataFrame:
        if sum(self.n.values()) == 0:
            return rows.withColumn("prediction", F.lit(None).cast("int"))
        return rows.withColumn("prediction", bayes.best_label(bayes.model_literal(self.entries()),
                                                              _x(bayes.NB_FEATURES)))

    def labels(self, x: np.ndarray) -> np.ndarray:
        known = [e for e in self.entries() if e["n"] > 0]
        if not known:
            return np.zeros(len(x), dtype=int)
        best = ln.highest_score(np.array([e["log_prior"] for e in known]), np.array([e["log_theta"] for e in known]), x)
        return np.array([e["label"] for e in known])[best]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, [(c, self.n[c], self.sums[c]) for c in sorted(self.n)], NB_STATE_SCHEMA)

    def load(self, df: DataFrame) -> None:
        for r in df.collect():
            self.n[int(r["label"])] = int(r["n"])
            self.sums[int(r["label"])] = [float(v) for v in r["feature_sums"]]


class LinearSVMState:
    name = "svm"
    seed = 20

    def __init__(self):
        self.p = ln.LinearSVMParams(len(CLASSIFIER_FEATURES["svm"]), N_CLASSES, averaged=True)
        self.params = ln.svm_initial(self.p)

    def update(self, train: DataFrame, n_rows: int, batch_id: int) -> None:
        rows = train.select("row_id", _x(CLASSIFIER_FEATURES["svm"]).alias("x"), "label")
        self.params = ln.sharded_pass(rows, n_rows, self.params, lambda s, x, y: ln.svm_epoch(s, x, y, self.p),
                                      self.p.n_features, self.seed + batch_id)

    def predict(self, rows: DataFrame) -> DataFrame:
        model = ln.linear_model_literal(ln.svm_model_entries(self.params, self.p))
        return rows.withColumn("prediction", ln.linear_best(model, _x(CLASSIFIER_FEATURES["svm"])))

    def labels(self, x: np.ndarray) -> np.ndarray:
        wb = self.params.reshape(self.p.n_classes, self.p.n_features + 1)
        return ln.highest_score(wb[:, -1], wb[:, :-1], x) + 1

    def to_df(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, ln.svm_model_entries(self.params, self.p), SVM_STATE_SCHEMA)

    def load(self, df: DataFrame) -> None:
        rows = sorted(df.collect(), key=lambda r: r["label"])
        self.params = np.concatenate([np.array(list(r["weights"]) + [r["intercept"]]) for r in rows])


class PerceptronState:
    name = "mlp"
    seed = 1

    def __init__(self):
        self.p = ln.PerceptronParams(len(CLASSIFIER_FEATURES["mlp"]), N_CLASSES)
        self.state = ln.mlp_initial(self.p)

    def update(self, train: DataFrame, n_rows: int, batch_id: int) -> None:
        rows = train.select("row_id", _x(CLASSIFIER_FEATURES["mlp"]).alias("x"), "label")
        self.state = ln.sharded_pass(rows, n_rows, self.state, lambda s, x, y: ln.mlp_epoch(s, x, y, self.p),
                                     self.p.n_features, self.seed + batch_id)

    def predict(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        models = spark.sparkContext.broadcast({-1: self.state})
        prepared = rows.select(F.lit(-1).cast("long").alias("batch_id"), "row_id",
                               _x(CLASSIFIER_FEATURES["mlp"]).alias("x"), "label")
        return prepared.mapInPandas(ln.mlp_predictor(models, self.p, self.p.n_features),
                                    "batch_id bigint, row_id bigint, label int, prediction int")

    def labels(self, x: np.ndarray) -> np.ndarray:
        return ln.mlp_predict(self.state[:self.p.n_weights()], x, self.p)

    def to_pandas(self) -> pd.DataFrame:
        from patrolstream.plans.learner_queries import mlp_weight_rows
        return mlp_weight_rows(self.p, 0, self.state).drop(columns=["batch_id"])

    def to_df(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, list(self.to_pandas().itertuples(index=False)), MLP_STATE_SCHEMA)

    def load(self, df: DataFrame) -> None:
        pdf = df.toPandas().sort_values(["layer", "src", "dst"])
        nw = self.p.n_weights()
        if len(pdf) != nw:
            raise ValueError(f"perceptron state has {len(pdf)} rows, expected {nw}")
        self.state = np.concatenate([pdf["weight"].to_numpy(), pdf["m"].to_numpy(), pdf["v"].to_numpy(),
                                     [float(pdf["step"].iloc[0])]])


class KMeansState:
    name = "kmeans"

    def __init__(self, seeds: list[list[float]]):
        self.centres = [list(map(float, c)) for c in seeds]
        self.weights = [0] * len(seeds)

    def update(self, train: DataFrame) -> None:
        points = train.select(km.point_column().alias("p"))
        sums = km.batch_cluster_sums(points, self.centres, len(self.centres[0]))
        self.centres, self.weights = km.apply_step(self.centres, self.weights, sums)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, [(k, int(self.weights[k]), list(self.centres[k])) for k in range(len(self.centres))],
                           KMEANS_STATE_SCHEMA)

    def load(self, df: DataFrame) -> None:
        rows = sorted(df.collect(), key=lambda r: r["cluster"])
        self.centres = [list(map(float, r["center"])) for r in rows]
        self.weights = [int(r["weight"]) for r in rows]


def _predictions(classifiers: dict, pdf: pd.DataFrame):
    """(name, labels) of every classifier; label 0 stands for none."""
    for name, model in classifiers.items():
        yield name, model.labels(pdf[CLASSIFIER_FEATURES[model.name]].to_numpy(dtype=float))


def _inputs(rows: DataFrame) -> DataFrame:
    return rows.select("row_id", "label", *[F.col(c).cast("double") for c in CLASSIFIER_FEATURES["nb"]])


def predict_all(classifiers: dict, rows: DataFrame) -> DataFrame:
    """(name, row_id, label, prediction) of every classifier for complete rows, in one pass over them."""
    def predict(batches):
        for pdf in batches:
            for name, labels in _predictions(classifiers, pdf):
                found = pd.Series(labels, index=pdf.index, dtype="Int32")
                yield pd.DataFrame({"name": name, "row_id": pdf["row_id"], "label": pdf["label"], "prediction": found.where(found > 0)})
    return _inputs(rows).mapInPandas(predict, "name string, row_id bigint, label int, prediction int")


def count_right(classifiers: dict, rows: DataFrame) -> dict[str, int]:
    """Right predictions of every classifier for complete rows, in one pass over them."""
    def count(batches):
        right = dict.fromkeys(classifiers, 0)
        for pdf in batches:
            for name, labels in _predictions(classifiers, pdf):
                right[name] += int((labels == pdf["label"].to_numpy()).sum())
        yield pd.DataFrame({"name": list(right), "n": list(right.values())})

    total = dict.fromkeys(classifiers, 0)
    for r in _inputs(rows).mapInPandas(count, "name string, n bigint").collect():
        total[r["name"]] += r["n"]
    return total


def accuracy_of(state, validation: DataFrame) -> tuple[int, int]:
    return _accuracy_counts(state.predict(validation).select("label", "prediction"))
