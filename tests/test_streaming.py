"""Streams and saved state: stream equals batch, restart and replay change nothing."""

from pyspark.sql import functions as F

from patrolstream.plans import bayes_queries, feature_queries, stream_queries
from tests.oracle import rows


def test_stream_nb_accuracy_equals_batch_form(spark, sf0001):
    streamed = stream_queries.stream_nb_accuracy(spark, sf0001)
    batch = bayes_queries.nb_accuracy_by_batch(spark, sf0001)
    assert rows(streamed.collect()) == rows(batch.collect())


def test_stream_resume_equals_uninterrupted_state(spark, sf0001):
    resumed = stream_queries.stream_resume(spark, sf0001)
    state = bayes_queries.nb_update(spark, sf0001)
    last = state.agg(F.max("batch_id")).first()[0]
    expected = state.where(F.col("batch_id") == last).select("label", "n", "feature_sums")
    assert rows(resumed.collect()) == rows(expected.collect())


def test_fresh_run_ignores_earlier_state(spark, sf0001):
    fresh = stream_queries.start_fresh_run(spark, sf0001)
    state = bayes_queries.nb_update(spark, sf0001)
    first = state.agg(F.min("batch_id")).first()[0]
    expected = state.where(F.col("batch_id") == first).select("label", "n", "feature_sums")
    assert rows(fresh.collect()) == rows(expected.collect())


def test_metric_log_rewrites_replace(spark, sf0001):
    logged = stream_queries.sink_metric_log(spark, sf0001, run_id="r1").drop("run_id", "model")
    assert rows(logged.collect()) == rows(bayes_queries.nb_accuracy_by_batch(spark, sf0001).collect())


def test_merge_state_equals_final_nb_state(spark, sf0001):
    merged = stream_queries.merge_nb_state(spark, sf0001)
    state = bayes_queries.nb_update(spark, sf0001)
    last = state.agg(F.max("batch_id")).first()[0]
    expected = state.where((F.col("batch_id") == last) & (F.col("n") > 0)).select("label", "n", "feature_sums")
    assert rows(merged.select("label", "n", "feature_sums").collect()) == rows(expected.collect())


def test_stream_feature_table_equals_batch(spark, sf0001):
    streamed = stream_queries.stream_feature_table(spark, sf0001)
    batch = feature_queries.build_feature_table(spark, sf0001)
    assert rows(streamed.collect()) == rows(batch.collect())


def test_reloaded_models_predict_identically(spark, sf0001, tmp_path):
    from patrolstream.plans import cluster_queries
    from patrolstream.sources import tables
    from patrolstream.streaming.trainer import BatchTrainer
    from patrolstream.operators import split as split_ops
    from patrolstream.plans import common
    trainer = BatchTrainer(spark, str(tmp_path / "store"), "r", tables.crime_categories(spark, sf0001),
                           tables.police_districts(spark, sf0001), ("nb", "svm", "mlp"),
                           seeds=cluster_queries.seed_centres(spark, sf0001), preview_rows=0)
    incidents = tables.incidents(spark, sf0001).where(F.col("batch_id") <= 1)
    trainer.process_incidents(incidents)
    validation = split_ops.validation_rows(common.split_table(spark, sf0001))
    in_memory = trainer._states
    reloaded = BatchTrainer(spark, str(tmp_path / "store"), "r", tables.crime_categories(spark, sf0001),
                            tables.police_districts(spark, sf0001), ("nb", "svm", "mlp"), preview_rows=0)
    again = reloaded.states_before(10**9)
    for name in ("nb", "svm", "mlp"):
        a = in_memory[name].predict(validation).select("row_id", "prediction").collect()
        b = again[name].predict(validation).select("row_id", "prediction").collect()
        assert sorted(a) == sorted(b)


def test_stream_kmeans_equals_batch_form(spark, sf0001):
    from patrolstream.plans import cluster_queries
    streamed = stream_queries.stream_kmeans_centres(spark, sf0001)
    batch = cluster_queries.kmeans_update(spark, sf0001)
    assert rows(streamed.collect(), 9) == rows(batch.collect(), 9)
