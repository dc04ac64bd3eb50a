"""DuckDB statements stating what the correlation queries return."""

from patrolstream.plans.sql_features import FEATURE_TABLE_CTE

_FEATURES = ["district_code", "x_scaled", "y_scaled", "hour", "minute", "year"]


def _pearson(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 OR stddev_pop({a}) FILTER (WHERE {both}) = 0 "
            f"OR stddev_pop({b}) FILTER (WHERE {both}) = 0 THEN NULL ELSE "
            f"covar_pop({a}, {b}) FILTER (WHERE {both}) / (stddev_pop({a}) FILTER (WHERE {both}) * "
            f"stddev_pop({b}) FILTER (WHERE {both})) END")


def _n(a: str, b: str) -> str:
    return f"count(*) FILTER (WHERE {a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b}))"


_FLOATS = ("WITH " + FEATURE_TABLE_CTE + ", f AS (SELECT " +
           ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES + ["label"]) + " FROM feats)")

CORR_PEARSON_SQL = _FLOATS + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_n(c, 'label')} AS n, {_pearson(c, 'label')} AS pearson FROM f" for c in _FEATURES)

FEATURE_CORRELATION_MATRIX_SQL = _FLOATS + " " + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_n(a, b)} AS n, "
    + (f"CASE WHEN ({_pearson(a, b)}) IS NULL THEN NULL ELSE 1.0 END" if a == b else _pearson(a, b))
    + " AS pearson FROM f"
    for a in _FEATURES + ["label"] for b in _FEATURES + ["label"])

CORR_SPEARMAN_SQL = _FLOATS + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_pop(rv) = 0 OR stddev_pop(rl) = 0 THEN NULL
            ELSE covar_pop(rv, rl) / (stddev_pop(rv) * stddev_pop(rl)) END AS spearman
    FROM (SELECT rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS rv,
                 rank() OVER (ORDER BY label) + (count(*) OVER (PARTITION BY label) - 1) / 2.0 AS rl
          FROM f WHERE {c} IS NOT NULL AND NOT isnan({c}) AND label IS NOT NULL AND NOT isnan(label))"""
    for c in _FEATURES)

SELECT_BY_CORRELATION_SQL = "WITH p AS (" + CORR_PEARSON_SQL + """)
SELECT feature, pearson, CAST(row_number() OVER (ORDER BY abs(pearson) DESC, feature) AS INTEGER) AS rank
FROM p WHERE pearson IS NOT NULL AND abs(pearson) >= 0.05"""

_CANDIDATES = ["district_code", "weekday", "x_scaled", "y_scaled", "day", "month", "year", "hour", "minute", "second"]

_CANDIDATE_ROWS = ("WITH " + FEATURE_TABLE_CTE + """,
f AS (SELECT CAST(f.district_code AS DOUBLE) AS district_code, CAST(isodow(r.occurred_at) AS DOUBLE) AS weekday,
             f.x_scaled, f.y_scaled, CAST(day(r.occurred_at) AS DOUBLE) AS day,
             CAST(month(r.occurred_at) AS DOUBLE) AS month, CAST(f.year AS DOUBLE) AS year,
             CAST(f.hour AS DOUBLE) AS hour, CAST(f.minute AS DOUBLE) AS minute,
             CAST(floor(second(r.occurred_at)) AS DOUBLE) AS second, CAST(f.label AS DOUBLE) AS label
      FROM feats f JOIN rec r USING (row_id))""")

CORRELATION_ANALYSIS_SQL = _CANDIDATE_ROWS + ", c AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, {_n(c, 'label')} AS n, {_pearson(c, 'label')} AS pearson,
       (SELECT CASE WHEN count(*) < 2 OR stddev_pop(rv) = 0 OR stddev_pop(rl) = 0 THEN NULL
                    ELSE covar_pop(rv, rl) / (stddev_pop(rv) * stddev_pop(rl)) END
        FROM (SELECT rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS rv,
                     rank() OVER (ORDER BY label) + (count(*) OVER (PARTITION BY label) - 1) / 2.0 AS rl
              FROM f WHERE {c} IS NOT NULL AND NOT isnan({c}) AND label IS NOT NULL)) AS spearman
    FROM f""" for c in _CANDIDATES) + """)
SELECT feature, n, pearson, spearman,
       CAST(row_number() OVER (ORDER BY abs(pearson) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c"""
