"""DuckDB statements stating what the log queries return."""

LOG_LINES_CTE = r"""
pieces AS (
  SELECT path, p.pos, p.line, len(string_split(content, chr(10))) AS n_pieces
  FROM accuracy_logs,
       LATERAL (SELECT unnest(string_split(content, chr(10))) AS line,
                       generate_subscripts(string_split(content, chr(10)), 1) - 1 AS pos) p),
lines AS (
  SELECT path,
         regexp_extract(path, '^(?:.*/)?logs/(.+)/([^/]+)$', 1) AS run,
         regexp_replace(regexp_extract(path, '^(?:.*/)?logs/(.+)/([^/]+)$', 2), '\.txt$', '') AS model,
         CAST(pos AS INTEGER) AS line_no,
         CASE WHEN regexp_matches(trim(regexp_replace(line, '\r$', '')),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(regexp_replace(line, '\r$', '')) AS DOUBLE) END AS accuracy
  FROM pieces
  WHERE pos >= 1 AND NOT (pos = n_pieces - 1 AND line = '')),
files AS (
  SELECT DISTINCT path, regexp_extract(path, '^(?:.*/)?logs/(.+)/([^/]+)$', 1) AS run,
         regexp_replace(regexp_extract(path, '^(?:.*/)?logs/(.+)/([^/]+)$', 2), '\.txt$', '') AS model
  FROM accuracy_logs)
"""

SCAN_METRIC_LOG_SQL = "WITH " + LOG_LINES_CTE + " SELECT path, run, model, line_no, accuracy FROM lines"

LEARNING_CURVES_SQL = "WITH " + LOG_LINES_CTE + """
SELECT model, line_no AS batch, count(accuracy) AS n_runs, avg(accuracy) AS mean_accuracy,
       min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
FROM lines GROUP BY model, line_no"""

ACCURACY_SUMMARY_BY_RUN_SQL = "WITH " + LOG_LINES_CTE + """
SELECT f.run, f.model, CAST(count(line_no) AS INTEGER) AS n_lines, CAST(count(accuracy) AS INTEGER) AS n_values,
       arg_min(accuracy, line_no) FILTER (WHERE accuracy IS NOT NULL) AS first_accuracy,
       arg_max(accuracy, line_no) FILTER (WHERE accuracy IS NOT NULL) AS last_accuracy,
       max(accuracy) AS best_accuracy,
       CAST(arg_min(line_no, (-accuracy, line_no)) FILTER (WHERE accuracy IS NOT NULL) AS INTEGER) AS best_batch
FROM files f LEFT JOIN lines l ON l.path IS NOT DISTINCT FROM f.path GROUP BY f.path, f.run, f.model"""

MODEL_COMPARISON_SQL = "WITH " + LOG_LINES_CTE + """
SELECT run, line_no AS batch, arg_min(model, (-accuracy, model)) AS best_model, max(accuracy) AS best_accuracy,
       CAST(count(*) AS INTEGER) AS n_models
FROM lines WHERE accuracy IS NOT NULL GROUP BY run, line_no"""

_MLP_LOGS = "FROM (SELECT * FROM accuracy_logs WHERE path LIKE '%/MLP.txt') a,"
TUNING_CURVES_SQL = "WITH " + LOG_LINES_CTE.replace("FROM accuracy_logs,", _MLP_LOGS) + """,
runs AS (SELECT DISTINCT run FROM files WHERE path LIKE '%/MLP.txt'),
mx AS (SELECT max(line_no) AS m FROM lines),
grid AS (SELECT run, CAST(b AS INTEGER) AS batch FROM runs, mx, range(1, mx.m + 1) t(b))
SELECT g.run, g.batch, l.accuracy FROM grid g LEFT JOIN lines l ON l.run = g.run AND l.line_no = g.batch"""
