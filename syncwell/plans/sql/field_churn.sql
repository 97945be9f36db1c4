-- Per module and copy field: updates compared with the record's previous update, and how many changed it.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
u AS (
  SELECT topic, "partition", "offset", "timestamp", key ->> '$.module' AS module, value ->> '$.id' AS source_id, value
  FROM m
  WHERE json_type(key) = 'OBJECT' AND list_has_all(['operation', 'module'], json_keys(key))
    AND json_type(key, '$.operation') = 'VARCHAR' AND key ->> '$.operation' = 'update'
    AND json_type(key, '$.module') = 'VARCHAR'
    AND key ->> '$.module' IN (SELECT module FROM field_mappings)
    AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
),
grid AS (SELECT DISTINCT module, unnest(copy_fields) AS field FROM field_mappings),
v AS (
  SELECT u.*, g.field,
    CASE WHEN json_type(u.value, '$."' || g.field || '"') IN ('OBJECT', 'ARRAY')
         THEN json_extract(u.value, '$."' || g.field || '"')::VARCHAR
         ELSE json_extract_string(u.value, '$."' || g.field || '"') END AS val
  FROM u JOIN grid g ON g.module = u.module
),
l AS (
  SELECT *, lag(val) OVER w AS prev, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY module, source_id, field ORDER BY "timestamp", "partition", "offset", topic)
)
SELECT g.module, g.field,
  count(l.rn) FILTER (WHERE l.rn > 1) AS compared,
  count(l.rn) FILTER (WHERE l.rn > 1 AND l.prev IS DISTINCT FROM l.val) AS changed
FROM grid g LEFT JOIN l ON l.module = g.module AND l.field = g.field
GROUP BY g.module, g.field
