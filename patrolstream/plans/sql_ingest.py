"""DuckDB statements stating what the frame binding and ingestion jobs return (typed rows only;
field text and quarantine layouts differ between JSON printers, so they are not stated here)."""

# Distinct frames, trimmed payloads, and every record of every envelope that is a JSON object
# whose values are all objects.
_RECORDS_CTE = r"""
fr AS (SELECT DISTINCT frame_id, batch_id, received_at, payload FROM incident_frames),
t AS (SELECT *, trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS text FROM fr),
env AS (SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_obj
         FROM t WHERE text <> ''),
rec AS (
  SELECT e.frame_id, e.batch_id, e.received_at, k.key AS record_key,
         json_extract(e.text, '$."' || k.key || '"') AS r
  FROM env e, LATERAL (SELECT unnest(json_keys(e.text)) AS key) k
  WHERE e.is_obj),
bad_values AS (SELECT DISTINCT frame_id FROM rec WHERE r IS NULL OR json_type(r) <> 'OBJECT'),
good AS (SELECT * FROM rec WHERE frame_id NOT IN (SELECT frame_id FROM bad_values)),
keyed AS (
  SELECT *, list_sort(json_keys(r)) AS ks FROM good
  WHERE regexp_matches(record_key, '^-?[0-9]+$') AND TRY_CAST(record_key AS BIGINT) IS NOT NULL)
"""


def _bound(where: str) -> str:
    fields = ", ".join(f"json_extract_string(r, '$.\"' || ks[{i + 1}] || '\"') AS v{i}" for i in range(9))
    return "WITH " + _RECORDS_CTE + f""",
b AS (SELECT CAST(record_key AS BIGINT) AS row_id, batch_id, received_at, {fields} FROM keyed WHERE {where})
SELECT row_id, batch_id, CAST(received_at AS TIMESTAMP) AS received_at,
       CASE WHEN regexp_matches(v0, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
            THEN TRY_CAST(v0 AS TIMESTAMP) END AS occurred_at,
       v1 AS category, v2 AS description, v3 AS day_of_week, v4 AS district, v5 AS resolution, v6 AS address,
       CASE WHEN regexp_matches(trim(v7), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(v7) AS DOUBLE) END AS x,
       CASE WHEN regexp_matches(trim(v8), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(v8) AS DOUBLE) END AS y
FROM b"""


BIND_SCHEMA_SQL = _bound("len(ks) = 9")

INGEST_INCIDENT_FRAMES_SQL = _bound("ks = ['f0', 'f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8']")

STREAM_MICROBATCHES_SQL = "WITH " + _RECORDS_CTE + """,
lines AS (SELECT batch_id, count(*) AS n_lines FROM env GROUP BY batch_id),
expected AS (SELECT * FROM keyed WHERE ks = ['f0', 'f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8']),
ingested AS (SELECT batch_id, count(*) AS n FROM expected GROUP BY batch_id),
bad_lines AS (SELECT batch_id, count(*) AS n FROM env
              WHERE NOT is_obj OR frame_id IN (SELECT frame_id FROM bad_values) GROUP BY batch_id),
bad_records AS (
  SELECT g.batch_id, count(*) AS n FROM good g
  WHERE NOT (regexp_matches(g.record_key, '^-?[0-9]+$') AND TRY_CAST(g.record_key AS BIGINT) IS NOT NULL)
     OR list_sort(json_keys(g.r)) <> ['f0', 'f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8']
  GROUP BY g.batch_id)
SELECT l.batch_id, l.n_lines, coalesce(i.n, 0) AS n_records, coalesce(bl.n, 0) + coalesce(br.n, 0) AS n_rejects
FROM lines l LEFT JOIN ingested i USING (batch_id) LEFT JOIN bad_lines bl USING (batch_id)
LEFT JOIN bad_records br USING (batch_id)"""
