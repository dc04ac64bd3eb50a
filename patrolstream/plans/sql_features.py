"""DuckDB statements stating what the feature and naive Bayes queries return.

They read the tables as views under their own names and serve as independent checks of
the Spark jobs in the tests.
"""

# Distinct records, per-batch bounds and the feature table of build_feature_table.
FEATURE_TABLE_CTE = """
rec AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
bounds AS (
  SELECT batch_id,
         min(x) FILTER (WHERE NOT isnan(x)) AS x_min, max(x) FILTER (WHERE NOT isnan(x)) AS x_max,
         min(y) FILTER (WHERE NOT isnan(y)) AS y_min, max(y) FILTER (WHERE NOT isnan(y)) AS y_max
  FROM incidents GROUP BY batch_id),
feats AS (
  SELECT r.row_id, r.batch_id, d.district_code,
         CASE WHEN r.x IS NULL THEN NULL WHEN isnan(r.x) THEN r.x WHEN b.x_max = b.x_min THEN 0.5
              ELSE (r.x - b.x_min) / (b.x_max - b.x_min) END AS x_scaled,
         CASE WHEN r.y IS NULL THEN NULL WHEN isnan(r.y) THEN r.y WHEN b.y_max = b.y_min THEN 0.5
              ELSE (r.y - b.y_min) / (b.y_max - b.y_min) END AS y_scaled,
         CAST(hour(r.occurred_at) AS INTEGER) AS hour, CAST(minute(r.occurred_at) AS INTEGER) AS minute,
         CAST(year(r.occurred_at) AS INTEGER) AS year, c.category_code AS label
  FROM rec r JOIN bounds b USING (batch_id)
  LEFT JOIN police_districts d ON d.district = r.district
  LEFT JOIN crime_categories c ON c.category = r.category),
split AS (
  SELECT *, (label IS NOT NULL AND district_code IS NOT NULL AND hour IS NOT NULL
             AND x_scaled IS NOT NULL AND NOT isnan(x_scaled) AND y_scaled IS NOT NULL AND NOT isnan(y_scaled))
            AS complete,
         md5('42:' || CAST(row_id AS VARCHAR)) < '33333333' AS is_validation
  FROM feats)
"""

FEATURE_TABLE_SQL = "WITH " + FEATURE_TABLE_CTE + " SELECT * FROM feats"

HOLDOUT_SPLIT_SQL = "WITH " + FEATURE_TABLE_CTE + " SELECT row_id, batch_id, complete, is_validation FROM split"

# Naive Bayes state after every batch, its model terms and the validation predictions.
NB_PREDICTIONS_CTE = FEATURE_TABLE_CTE + """,
stats AS (
  SELECT batch_id, label, count(*) AS n, sum(CAST(district_code AS DOUBLE)) AS s0, sum(x_scaled) AS s1,
         sum(y_scaled) AS s2, sum(CAST(hour AS DOUBLE)) AS s3
  FROM split WHERE complete AND NOT is_validation GROUP BY batch_id, label),
grid AS (SELECT b.batch_id, c.category_code AS label
         FROM (SELECT DISTINCT batch_id FROM incidents) b CROSS JOIN crime_categories c),
state AS (
  SELECT g.batch_id, g.label,
         sum(coalesce(s.n, 0)) OVER w AS n, sum(coalesce(s.s0, 0)) OVER w AS s0,
         sum(coalesce(s.s1, 0)) OVER w AS s1, sum(coalesce(s.s2, 0)) OVER w AS s2,
         sum(coalesce(s.s3, 0)) OVER w AS s3
  FROM grid g LEFT JOIN stats s USING (batch_id, label)
  WINDOW w AS (PARTITION BY g.label ORDER BY g.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
model AS (
  SELECT batch_id, label, n, ln(n / sum(n) OVER (PARTITION BY batch_id)) AS lp,
         ln((s0 + 0.01) / (s0 + s1 + s2 + s3 + 0.04)) AS t0, ln((s1 + 0.01) / (s0 + s1 + s2 + s3 + 0.04)) AS t1,
         ln((s2 + 0.01) / (s0 + s1 + s2 + s3 + 0.04)) AS t2, ln((s3 + 0.01) / (s0 + s1 + s2 + s3 + 0.04)) AS t3
  FROM state),
scored AS (
  SELECT v.batch_id, v.row_id, v.label, m.label AS cand,
         m.lp + ((((0.0 + v.district_code * m.t0) + v.x_scaled * m.t1) + v.y_scaled * m.t2) + v.hour * m.t3) AS score
  FROM split v JOIN model m ON m.batch_id = v.batch_id AND m.n > 0
  WHERE v.complete AND v.is_validation),
pred AS (
  SELECT batch_id, row_id, label, cand AS prediction FROM scored
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, cand) = 1)
"""

NB_STATE_SQL = ("WITH " + NB_PREDICTIONS_CTE +
                " SELECT batch_id, label, CAST(n AS BIGINT) AS n, [s0, s1, s2, s3] AS feature_sums FROM state")

NB_PREDICTIONS_SQL = "WITH " + NB_PREDICTIONS_CTE + " SELECT batch_id, row_id, label, prediction FROM pred"

NB_ACCURACY_BY_BATCH_SQL = "WITH " + NB_PREDICTIONS_CTE + """
SELECT batch_id, count(*) AS n_validation, count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM pred GROUP BY batch_id"""

NB_ACCURACY_SQL = "WITH " + NB_PREDICTIONS_CTE + """
SELECT count(*) AS n_validation, count(*) FILTER (WHERE label = prediction) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM pred"""

NB_CONFUSION_SQL = ("WITH " + NB_PREDICTIONS_CTE +
                    " SELECT batch_id, label, prediction, count(*) AS n FROM pred GROUP BY ALL")

NB_CUMULATIVE_ACCURACY_SQL = "WITH " + NB_PREDICTIONS_CTE + """,
per AS (SELECT batch_id, count(*) AS nv, count(*) FILTER (WHERE label = prediction) AS nc FROM pred GROUP BY batch_id)
SELECT batch_id, sum(nv) OVER w AS n_validation, sum(nc) OVER w AS n_correct,
       sum(nc) OVER w / sum(nv) OVER w AS accuracy
FROM per WINDOW w AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

NB_CLASSIFICATION_REPORT_SQL = "WITH " + NB_PREDICTIONS_CTE + """,
cm AS (SELECT batch_id, label, prediction, count(*) AS n FROM pred GROUP BY ALL),
t AS (SELECT batch_id, label AS cls, sum(n) AS support, sum(n) FILTER (WHERE label = prediction) AS tp
      FROM cm GROUP BY ALL),
p AS (SELECT batch_id, prediction AS cls, sum(n) AS npred FROM cm GROUP BY ALL),
pc AS (SELECT coalesce(t.batch_id, p.batch_id) AS batch_id, coalesce(t.cls, p.cls) AS cls,
              coalesce(t.support, 0) AS support, coalesce(t.tp, 0) AS tp, coalesce(p.npred, 0) AS npred
       FROM t FULL OUTER JOIN p ON t.batch_id = p.batch_id AND t.cls = p.cls),
m AS (SELECT batch_id, cls, support,
             CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM pc),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT batch_id, CAST(cls AS VARCHAR) AS class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT batch_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY batch_id
UNION ALL
SELECT batch_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY batch_id"""

# Final naive Bayes model applied to the unlabeled incidents, scaled by the table's own range.
NB_FINAL_MODEL_CTE = NB_PREDICTIONS_CTE + """,
final AS (SELECT * FROM model WHERE batch_id = (SELECT max(batch_id) FROM model) AND n > 0)
"""


def _unlabeled_scores_sql(bounds_from: str, non_negative: bool) -> str:
    guard = (" AND u.district_code >= 0 AND u.x_scaled >= 0 AND u.y_scaled >= 0 AND u.hour >= 0"
             if non_negative else "")
    return "WITH " + NB_FINAL_MODEL_CTE + f""",
ub AS (SELECT min(x) FILTER (WHERE NOT isnan(x)) AS x_min, max(x) FILTER (WHERE NOT isnan(x)) AS x_max,
              min(y) FILTER (WHERE NOT isnan(y)) AS y_min, max(y) FILTER (WHERE NOT isnan(y)) AS y_max
       FROM {bounds_from}),
u AS (
  SELECT r.row_id, d.district_code,
         CASE WHEN r.x IS NULL THEN NULL WHEN isnan(r.x) THEN r.x WHEN ub.x_max = ub.x_min THEN 0.5
              ELSE (r.x - ub.x_min) / (ub.x_max - ub.x_min) END AS x_scaled,
         CASE WHEN r.y IS NULL THEN NULL WHEN isnan(r.y) THEN r.y WHEN ub.y_max = ub.y_min THEN 0.5
              ELSE (r.y - ub.y_min) / (ub.y_max - ub.y_min) END AS y_scaled,
         CAST(hour(r.occurred_at) AS INTEGER) AS hour
  FROM unlabeled_incidents r CROSS JOIN ub LEFT JOIN police_districts d ON d.district = r.district),
ok AS (SELECT * FROM u WHERE district_code IS NOT NULL AND hour IS NOT NULL AND x_scaled IS NOT NULL
       AND NOT isnan(x_scaled) AND y_scaled IS NOT NULL AND NOT isnan(y_scaled){guard.replace('u.', '')}),
best AS (
  SELECT ok.row_id, m.label FROM ok CROSS JOIN final m
  QUALIFY row_number() OVER (PARTITION BY ok.row_id ORDER BY
    m.lp + ((((0.0 + ok.district_code * m.t0) + ok.x_scaled * m.t1) + ok.y_scaled * m.t2) + ok.hour * m.t3) DESC,
    m.label) = 1)
SELECT u.row_id, b.label AS predicted_label, c.category AS predicted_category
FROM u LEFT JOIN best b USING (row_id) LEFT JOIN crime_categories c ON c.category_code = b.label"""


SCORE_UNLABELED_SQL = _unlabeled_scores_sql("unlabeled_incidents", False)
SCORE_WITH_FIXED_BOUNDS_SQL = _unlabeled_scores_sql("incidents", True)

# Record-level statements over distinct records.
_REC = "WITH rec AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY row_id) = 1)"

DEDUPE_INCIDENTS_SQL = _REC + """
SELECT row_id, batch_id, received_at, occurred_at, category, description, day_of_week, district, resolution,
       address, x, y FROM rec"""

ENCODE_CATEGORY_SQL = _REC + """
SELECT r.row_id, r.category, c.category_code AS label FROM rec r LEFT JOIN crime_categories c ON c.category = r.category"""

ENCODE_DISTRICT_SQL = _REC + """
SELECT r.row_id, r.district, d.district_code FROM rec r LEFT JOIN police_districts d ON d.district = r.district"""

ENCODE_WEEKDAY_SQL = _REC + """
SELECT row_id, day_of_week,
       CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4
                        WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END AS reported_code,
       CAST(isodow(occurred_at) AS INTEGER) AS weekday_code
FROM rec"""

DECODE_LABEL_SQL = _REC + """
SELECT r.row_id, c.category_code AS label, c.category AS category_name
FROM rec r LEFT JOIN crime_categories c ON c.category = r.category"""

DATE_PARTS_SQL = _REC + """
SELECT row_id, CAST(day(occurred_at) AS INTEGER) AS day, CAST(month(occurred_at) AS INTEGER) AS month,
       CAST(year(occurred_at) AS INTEGER) AS year, CAST(hour(occurred_at) AS INTEGER) AS hour,
       CAST(minute(occurred_at) AS INTEGER) AS minute, CAST(floor(second(occurred_at)) AS INTEGER) AS second
FROM rec"""

ASSEMBLE_VECTOR_SQL = _REC + """
SELECT row_id, batch_id, CASE WHEN x IS NULL OR y IS NULL THEN NULL ELSE [x, y] END AS xy FROM rec"""

MINMAX_SCALE_SQL = "WITH " + FEATURE_TABLE_CTE + " SELECT row_id, batch_id, x_scaled, y_scaled FROM feats"

UNPACK_VECTOR_SQL = "WITH " + FEATURE_TABLE_CTE + """
SELECT row_id, CASE WHEN x_scaled IS NULL OR y_scaled IS NULL THEN NULL ELSE x_scaled END AS x_scaled,
       CASE WHEN x_scaled IS NULL OR y_scaled IS NULL THEN NULL ELSE y_scaled END AS y_scaled FROM feats"""

BATCH_SCALE_BOUNDS_SQL = "WITH " + FEATURE_TABLE_CTE + """
SELECT b.batch_id, n.n, b.x_min, b.x_max, b.y_min, b.y_max
FROM bounds b JOIN (SELECT batch_id, count(*) AS n FROM rec GROUP BY batch_id) n USING (batch_id)"""

HASH_FEATURES_SQL = "WITH " + FEATURE_TABLE_CTE + """,
slots AS (
  SELECT row_id, list_filter([
      {'i': 98431, 'v': CAST(hour AS DOUBLE)}, {'i': 111229, 'v': CAST(minute AS DOUBLE)},
      {'i': 179496, 'v': x_scaled}, {'i': 221315, 'v': CAST(year AS DOUBLE)},
      {'i': 238089, 'v': y_scaled}, {'i': 255183, 'v': CAST(district_code AS DOUBLE)}],
      lambda e: e.v IS NOT NULL) AS e
  FROM feats)
SELECT row_id, 262144 AS size, list_transform(e, lambda s: s.i) AS indices,
       list_transform(e, lambda s: s.v) AS "values"
FROM slots"""

PROJECT_FEATURES_SQL = "WITH " + FEATURE_TABLE_CTE + """
SELECT row_id, batch_id, 'mlp' AS model, [CAST(district_code AS DOUBLE), x_scaled, y_scaled] AS features, label
FROM feats WHERE district_code IS NOT NULL AND x_scaled IS NOT NULL AND NOT isnan(x_scaled)
  AND y_scaled IS NOT NULL AND NOT isnan(y_scaled) AND label IS NOT NULL
UNION ALL
SELECT row_id, batch_id, m.model, [CAST(district_code AS DOUBLE), x_scaled, y_scaled, CAST(hour AS DOUBLE)], label
FROM feats, (VALUES ('svm'), ('nb'), ('kmeans')) m(model)
WHERE district_code IS NOT NULL AND x_scaled IS NOT NULL AND NOT isnan(x_scaled) AND y_scaled IS NOT NULL
  AND NOT isnan(y_scaled) AND hour IS NOT NULL AND (label IS NOT NULL OR m.model = 'kmeans')"""

UNKNOWN_CODE_REPORT_SQL = "WITH " + FEATURE_TABLE_CTE + """
SELECT f.batch_id, count(*) AS n,
       count(*) FILTER (WHERE r.category IS NULL) AS null_category,
       count(*) FILTER (WHERE r.category IS NOT NULL AND f.label IS NULL) AS unknown_category,
       count(*) FILTER (WHERE r.district IS NULL) AS null_district,
       count(*) FILTER (WHERE r.district IS NOT NULL AND f.district_code IS NULL) AS unknown_district,
       count(*) FILTER (WHERE f.x_scaled IS NULL OR isnan(f.x_scaled) OR f.y_scaled IS NULL OR isnan(f.y_scaled))
         AS bad_xy,
       count(*) FILTER (WHERE r.occurred_at IS NULL) AS null_time,
       count(*) FILTER (WHERE s.complete) AS complete
FROM feats f JOIN rec r USING (row_id) JOIN split s USING (row_id) GROUP BY f.batch_id"""

CLASS_DISTRIBUTION_BY_BATCH_SQL = "WITH " + FEATURE_TABLE_CTE + """,
c AS (SELECT batch_id, label, count(*) AS n FROM feats GROUP BY batch_id, label)
SELECT batch_id, label, n, n / sum(n) OVER (PARTITION BY batch_id) AS share,
       label IS NOT NULL AND row_number() OVER (PARTITION BY batch_id ORDER BY label IS NULL, n DESC, label) = 1
         AS is_majority
FROM c"""

FEATURE_DRIFT_SQL = """WITH b AS (
  SELECT batch_id, min(x) FILTER (NOT isnan(x)) AS x0, max(x) FILTER (NOT isnan(x)) AS x1,
         min(y) FILTER (NOT isnan(y)) AS y0, max(y) FILTER (NOT isnan(y)) AS y1
  FROM incidents GROUP BY batch_id),
p AS (SELECT *, lag(batch_id) OVER w AS pb, lag(x0) OVER w AS px0, lag(x1) OVER w AS px1, lag(y0) OVER w AS py0, lag(y1) OVER w AS py1
      FROM b WINDOW w AS (ORDER BY batch_id)),
n AS (SELECT batch_id, coalesce(category_code, 0) AS label, count(*) AS n
      FROM (SELECT DISTINCT row_id, batch_id, category FROM incidents) i LEFT JOIN crime_categories USING (category)
      GROUP BY 1, 2),
s AS (SELECT batch_id, label, n / sum(n) OVER (PARTITION BY batch_id) AS share FROM n),
d AS (SELECT p.batch_id, sum(abs(coalesce(a.share, 0) - coalesce(o.share, 0))) / 2 AS label_shift
      FROM p CROSS JOIN (SELECT DISTINCT label FROM s) l
      LEFT JOIN s a ON a.batch_id = p.batch_id AND a.label = l.label LEFT JOIN s o ON o.batch_id = p.pb AND o.label = l.label
      WHERE pb IS NOT NULL GROUP BY p.batch_id)
SELECT batch_id, pb AS previous_batch_id, x0 - px0 AS x_min_shift, x1 - px1 AS x_max_shift, y0 - py0 AS y_min_shift,
       y1 - py1 AS y_max_shift, label_shift,
       coalesce(greatest(abs(x0 - px0), abs(x1 - px1)) > 0.1 * (px1 - px0), false)
         OR coalesce(greatest(abs(y0 - py0), abs(y1 - py1)) > 0.1 * (py1 - py0), false) AS flagged
FROM p LEFT JOIN d USING (batch_id)"""

ARRIVAL_ORDER_SQL = _REC + """
SELECT row_id, batch_id, row_number() OVER (ORDER BY batch_id, received_at, row_id) AS arrival FROM rec"""

FIRST_ROW_PER_LABEL_SQL = _REC + """,
a AS (SELECT r.row_id, r.batch_id, c.category_code AS label,
             row_number() OVER (ORDER BY r.batch_id, r.received_at, r.row_id) AS arrival
      FROM rec r LEFT JOIN crime_categories c ON c.category = r.category)
SELECT label, row_id, batch_id, arrival FROM a WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label ORDER BY arrival) = 1"""

SORT_BY_LABEL_SQL = "WITH " + FEATURE_TABLE_CTE + " SELECT * FROM feats"

PREVIEW_ROWS_SQL = "WITH " + FEATURE_TABLE_CTE + """
SELECT batch_id, row_id, district_code, x_scaled, y_scaled, hour, minute, year, label FROM feats
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY row_id) <= 20"""

EXTRACT_LABEL_ANCHORS_SQL = "WITH " + FEATURE_TABLE_CTE + """
SELECT district_code, x_scaled, y_scaled, hour, minute, year, label FROM feats WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY label ORDER BY row_id) = 1"""

APPEND_ANCHORS_SQL = "WITH " + FEATURE_TABLE_CTE + """,
t AS (SELECT * FROM split WHERE complete AND NOT is_validation)
SELECT batch_id, row_id, false AS is_anchor, district_code, x_scaled, y_scaled, hour, minute, year, label FROM t
UNION ALL
SELECT b.batch_id, NULL, true, a.district_code, a.x_scaled, a.y_scaled, a.hour, a.minute, a.year, a.label
FROM (SELECT DISTINCT batch_id FROM t) b CROSS JOIN label_anchors a"""

PREPARE_FEATURES_SQL = HASH_FEATURES_SQL.replace(
    'SELECT row_id, 262144 AS size, list_transform(e, lambda s: s.i) AS indices,\n'
    '       list_transform(e, lambda s: s.v) AS "values"\nFROM slots',
    'SELECT f.*, list_transform(e, lambda s: s.i) AS indices, list_transform(e, lambda s: s.v) AS "values"\n'
    'FROM slots JOIN feats f USING (row_id) WHERE f.batch_id = (SELECT min(batch_id) FROM incidents)')

CLEAN_INCIDENTS_SQL = """WITH rec AS (
  SELECT DISTINCT row_id, batch_id, received_at, occurred_at, category, description, day_of_week, district, resolution, address, x, y,
         coalesce(x BETWEEN -123 AND -122 AND y BETWEEN 37 AND 38, false) AS good FROM incidents),
usual AS (SELECT address, x, y FROM rec WHERE good AND address IS NOT NULL GROUP BY address, x, y
          QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, x, y) = 1),
c AS (SELECT category AS name, translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM crime_categories),
d AS (SELECT district AS name, translate(district, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM police_districts)
SELECT row_id, batch_id, received_at, occurred_at, coalesce(c.name, rec.category) AS category, description, day_of_week,
       coalesce(d.name, rec.district) AS district, resolution, rec.address,
       CASE WHEN good THEN rec.x ELSE usual.x END AS x, CASE WHEN good THEN rec.y ELSE usual.y END AS y
FROM rec LEFT JOIN usual ON usual.address = rec.address
LEFT JOIN c ON c.folded = translate(trim(rec.category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
LEFT JOIN d ON d.folded = translate(trim(rec.district, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
