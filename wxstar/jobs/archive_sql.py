"""DuckDB SQL stating what the jobs over archived responses return."""

RESPONSE_FORMAT_CHANGES = """
WITH docs AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(body AS JSON) AS doc
  FROM archived_responses WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM docs)),
nodes AS (
  SELECT DISTINCT day, regexp_replace(substr(t.fullkey, 3), '\\[[0-9]+\\]', '[]', 'g') AS path,
    CASE WHEN t.type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(t.type)
      WHEN t.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
  FROM docs, json_tree(docs.doc) AS t WHERE t.type <> 'NULL' AND t.fullkey <> '$'
),
types AS (SELECT day, path, list(kind ORDER BY kind) AS types FROM nodes GROUP BY day, path),
pairs AS (
  SELECT d.day, t.path, t.types AS now, NULL AS old FROM days d JOIN types t ON t.day = d.day
  UNION ALL SELECT d.day, t.path, NULL, t.types FROM days d JOIN types t ON t.day = d.before
),
both_ AS (SELECT day, path, any_value(now) AS now, any_value(old) AS old FROM pairs GROUP BY day, path)
SELECT day AS fetch_day, path,
  CASE WHEN old IS NULL THEN 'new' WHEN now IS NULL THEN 'lost' ELSE 'retyped' END AS change,
  coalesce(old, []) AS types_before, coalesce(now, []) AS types_now
FROM both_ WHERE old IS DISTINCT FROM now"""
