-- Rejected change messages with their reason, one per position.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", key AS raw_key, value AS raw_value,
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
k AS (
  SELECT *, coalesce(json_type(key) = 'OBJECT' AND list_has_all(['operation', 'module'], json_keys(key))
             AND json_type(key, '$.operation') = 'VARCHAR'
             AND coalesce(json_type(key, '$.module'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS key_ok
  FROM m
),
r AS (
  SELECT *,
    CASE WHEN NOT key_ok THEN 'bad_key'
         WHEN key ->> '$.operation' NOT IN ('update', 'delete') THEN NULL
         WHEN key ->> '$.module' IS NULL OR key ->> '$.module' NOT IN (SELECT module FROM field_mappings) THEN 'unmapped_module'
         WHEN key ->> '$.operation' = 'update' AND NOT coalesce(json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR', false) THEN 'bad_value'
         WHEN key ->> '$.operation' = 'delete' AND NOT coalesce(json_type(value) = 'VARCHAR', false) THEN 'bad_value' END AS reason
  FROM k
)
SELECT topic, "partition", "offset", reason, raw_key AS key, raw_value AS value FROM r WHERE reason IS NOT NULL
