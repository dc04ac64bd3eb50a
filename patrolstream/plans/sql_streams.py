"""DuckDB statements stating what the streaming, logging and state jobs return.

A stream over the stored tables, replayed one batch per micro-batch, must end with the same
result as the batch form, so most statements reuse the batch-form ones.
"""

from patrolstream.plans.sql_features import (FEATURE_TABLE_CTE, FEATURE_TABLE_SQL, NB_ACCURACY_BY_BATCH_SQL,
                                            NB_PREDICTIONS_CTE)

SPLIT_FRAMES_SQL = """
SELECT frame_id, batch_id, 0 AS piece_no, payload AS piece
FROM (SELECT DISTINCT frame_id, batch_id, received_at, payload FROM incident_frames) WHERE payload <> ''"""

SOURCE_TEXT_STREAM_SQL = "SELECT frame_id, batch_id, payload AS value FROM incident_frames"

STREAM_NB_ACCURACY_SQL = NB_ACCURACY_BY_BATCH_SQL

STREAM_FEATURE_TABLE_SQL = FEATURE_TABLE_SQL

_NB_STATE_AT = "WITH " + NB_PREDICTIONS_CTE + """
SELECT label, CAST(n AS BIGINT) AS n, [s0, s1, s2, s3] AS feature_sums FROM state
WHERE batch_id = (SELECT {}(batch_id) FROM incidents)"""

STREAM_RESUME_SQL = _NB_STATE_AT.format("max")

START_FRESH_RUN_SQL = _NB_STATE_AT.format("min")

MERGE_NB_STATE_SQL = "WITH " + NB_PREDICTIONS_CTE + """
SELECT label, CAST(count(*) AS BIGINT) AS n,
       [sum(CAST(district_code AS DOUBLE)), sum(x_scaled), sum(y_scaled), sum(CAST(hour AS DOUBLE))] AS feature_sums,
       max(batch_id) AS last_batch_id
FROM split WHERE complete AND NOT is_validation GROUP BY label"""

SINK_METRIC_LOG_SQL = ("SELECT 'metric-log-run' AS run_id, 'nb' AS model, * FROM (" + NB_ACCURACY_BY_BATCH_SQL + ")")

MODEL_SAVE_RESUME_SQL = "WITH " + FEATURE_TABLE_CTE + """,
trained AS (SELECT DISTINCT batch_id FROM split WHERE complete AND NOT is_validation)
SELECT m.model, t.batch_id, m.n AS n_state_rows
FROM trained t CROSS JOIN (VALUES ('nb', 39), ('svm', 39), ('kmeans', 8), ('mlp', 4339)) m(model, n)"""
