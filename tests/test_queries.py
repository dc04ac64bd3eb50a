"""Queries over the stored tables compared with DuckDB statements of what they return."""

import os

import pytest
from pyspark.sql import functions as F

from patrolstream.plans import (bayes_queries, correlation_queries, feature_queries, ingest_queries, log_queries,
                                sql_correlation, sql_features, sql_ingest, sql_logs)
from tests.oracle import assert_same, duck

CASES = [
    (bayes_queries.nb_accuracy_by_batch, sql_features.NB_ACCURACY_BY_BATCH_SQL),
    (bayes_queries.holdout_split, sql_features.HOLDOUT_SPLIT_SQL),
    (bayes_queries.nb_update, sql_features.NB_STATE_SQL),
    (bayes_queries.predict_class, sql_features.NB_PREDICTIONS_SQL),
    (bayes_queries.accuracy, sql_features.NB_ACCURACY_SQL),
    (bayes_queries.confusion_matrix, sql_features.NB_CONFUSION_SQL),
    (bayes_queries.classification_report, sql_features.NB_CLASSIFICATION_REPORT_SQL),
    (bayes_queries.cumulative_accuracy, sql_features.NB_CUMULATIVE_ACCURACY_SQL),
    (bayes_queries.score_unlabeled, sql_features.SCORE_UNLABELED_SQL),
    (bayes_queries.score_with_fixed_bounds, sql_features.SCORE_WITH_FIXED_BOUNDS_SQL),
    (feature_queries.build_feature_table, sql_features.FEATURE_TABLE_SQL),
    (log_queries.scan_metric_log, sql_logs.SCAN_METRIC_LOG_SQL),
    (log_queries.learning_curves, sql_logs.LEARNING_CURVES_SQL),
    (log_queries.accuracy_summary_by_run, sql_logs.ACCURACY_SUMMARY_BY_RUN_SQL),
    (log_queries.model_comparison, sql_logs.MODEL_COMPARISON_SQL),
    (log_queries.tuning_curves, sql_logs.TUNING_CURVES_SQL),
    (correlation_queries.corr_pearson, sql_correlation.CORR_PEARSON_SQL),
    (ingest_queries.bind_schema, sql_ingest.BIND_SCHEMA_SQL),
    (ingest_queries.ingest_incident_frames, sql_ingest.INGEST_INCIDENT_FRAMES_SQL),
    (correlation_queries.corr_spearman, sql_correlation.CORR_SPEARMAN_SQL),
    (correlation_queries.feature_correlation_matrix, sql_correlation.FEATURE_CORRELATION_MATRIX_SQL),
    (correlation_queries.select_by_correlation, sql_correlation.SELECT_BY_CORRELATION_SQL),
    (correlation_queries.correlation_analysis, sql_correlation.CORRELATION_ANALYSIS_SQL),
    (feature_queries.dedupe_incidents, sql_features.DEDUPE_INCIDENTS_SQL),
    (feature_queries.clean_incidents, sql_features.CLEAN_INCIDENTS_SQL),
    (feature_queries.encode_category, sql_features.ENCODE_CATEGORY_SQL),
    (feature_queries.encode_district, sql_features.ENCODE_DISTRICT_SQL),
    (feature_queries.encode_weekday, sql_features.ENCODE_WEEKDAY_SQL),
    (feature_queries.decode_label, sql_features.DECODE_LABEL_SQL),
    (feature_queries.date_parts, sql_features.DATE_PARTS_SQL),
    (feature_queries.assemble_vector, sql_features.ASSEMBLE_VECTOR_SQL),
    (feature_queries.minmax_scale, sql_features.MINMAX_SCALE_SQL),
    (feature_queries.unpack_vector, sql_features.UNPACK_VECTOR_SQL),
    (feature_queries.batch_scale_bounds, sql_features.BATCH_SCALE_BOUNDS_SQL),
    (feature_queries.hash_features, sql_features.HASH_FEATURES_SQL),
    (feature_queries.prepare_features, sql_features.PREPARE_FEATURES_SQL),
    (feature_queries.project_features, sql_features.PROJECT_FEATURES_SQL),
    (feature_queries.unknown_code_report, sql_features.UNKNOWN_CODE_REPORT_SQL),
    (feature_queries.class_distribution_by_batch, sql_features.CLASS_DISTRIBUTION_BY_BATCH_SQL),
    (feature_queries.arrival_order, sql_features.ARRIVAL_ORDER_SQL),
    (feature_queries.first_row_per_label, sql_features.FIRST_ROW_PER_LABEL_SQL),
    (feature_queries.sort_by_label, sql_features.SORT_BY_LABEL_SQL),
    (feature_queries.preview_rows, sql_features.PREVIEW_ROWS_SQL),
    (feature_queries.extract_label_anchors, sql_features.EXTRACT_LABEL_ANCHORS_SQL),
    (feature_queries.append_anchors, sql_features.APPEND_ANCHORS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_statement(spark, data_dir, query, sql):
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_split_is_disjoint_complete_and_about_a_fifth(spark, sf001):
    split = bayes_queries.holdout_split(spark, sf001)
    row = split.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("row_id").alias("ids"),
                    F.avg(F.col("is_validation").cast("double")).alias("share")).first()
    assert row["n"] == row["ids"] and 0.17 < row["share"] < 0.23


def test_nb_state_independent_of_batch_boundaries(spark, sf001):
    state = bayes_queries.nb_update(spark, sf001)
    last = state.agg(F.max("batch_id")).first()[0]
    final = {r["label"]: (r["n"], [round(v, 6) for v in r["feature_sums"]])
             for r in state.where(F.col("batch_id") == last).collect()}
    from patrolstream.operators import bayes
    from patrolstream.operators import split as split_ops
    from patrolstream.plans import common
    train = split_ops.training_rows(common.split_table(spark, sf001)).withColumn("batch_id", F.lit(0).cast("long"))
    one = bayes.batch_label_stats(train).collect()
    merged = {r["label"]: (r["n"], [round(r[f"s{j}"], 6) for j in range(4)]) for r in one}
    assert {k: v for k, v in final.items() if v[0] > 0} == merged


def test_dedupe_and_encodings_cover_every_record(spark, sf001):
    distinct_ids = feature_queries.dedupe_incidents(spark, sf001).count()
    for q in (feature_queries.encode_category, feature_queries.encode_district, feature_queries.date_parts,
              feature_queries.arrival_order, feature_queries.minmax_scale):
        df = q(spark, sf001)
        assert df.count() == distinct_ids == df.select("row_id").distinct().count()


def test_arrival_order_is_dense(spark, sf001):
    arr = feature_queries.arrival_order(spark, sf001)
    row = arr.agg(F.min("arrival"), F.max("arrival"), F.countDistinct("arrival"), F.count(F.lit(1))).first()
    assert row[0] == 1 and row[1] == row[2] == row[3]


def test_approx_spearman_within_bound(spark, sf001):
    exact = {r["feature"]: r for r in correlation_queries.corr_spearman(spark, sf001).collect()}
    approx = {r["feature"]: r for r in correlation_queries.approx_corr_spearman(spark, sf001).collect()}
    for f, r in exact.items():
        assert approx[f]["n"] == r["n"]
        if r["spearman"] is None:
            assert approx[f]["spearman"] is None
        else:
            assert abs(approx[f]["spearman"] - r["spearman"]) <= 0.02


def test_sorted_output_order(spark, sf001):
    got = [(r["label"], r["row_id"]) for r in feature_queries.sort_by_label(spark, sf001).collect()]
    key = [(l is None, l if l is not None else 0, rid) for l, rid in got]
    assert key == sorted(key)


def test_ingest_round_trip(spark, sf0001):
    """Incident rows packed into JSON envelopes and ingested again come back unchanged."""
    from patrolstream.sources import frames as fr
    from patrolstream.sources import tables
    inc = tables.incidents(spark, sf0001).distinct().where(~F.isnan("x") & ~F.isnan("y"))
    fields = F.struct(F.date_format("occurred_at", "yyyy-MM-dd HH:mm:ss").alias("f0"), F.col("category").alias("f1"),
                      F.col("description").alias("f2"), F.col("day_of_week").alias("f3"),
                      F.col("district").alias("f4"), F.col("resolution").alias("f5"), F.col("address").alias("f6"),
                      F.col("x").alias("f7"), F.col("y").alias("f8"))
    frames = inc.groupBy("batch_id", (F.col("row_id") % 7).alias("frame_id")).agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col("row_id").cast("string"), fields))),
                  {"ignoreNullFields": "false"}).alias("payload"), F.min("received_at").alias("received_at"))
    frames = frames.withColumn("frame_id", F.col("batch_id") * 100 + F.col("frame_id"))
    parsed = fr.with_envelopes(frames)
    got = fr.incident_rows(fr.decode_records(parsed)).drop("received_at")
    want = inc.drop("received_at").select(got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert fr.rejects(parsed, fr.decode_records(parsed)).count() == 0
