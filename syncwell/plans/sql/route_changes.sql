-- Classification of every change message position.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
k AS (
  SELECT *,
    coalesce(json_type(key) = 'OBJECT'
             AND list_has_all(['operation', 'module'], json_keys(key))
             AND json_type(key, '$.operation') = 'VARCHAR'
             AND coalesce(json_type(key, '$.module'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS key_ok
  FROM m
),
d AS (
  SELECT *,
    CASE WHEN key_ok THEN key ->> '$.operation' END AS op,
    CASE WHEN key_ok THEN key ->> '$.module' END AS mod,
    CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
         THEN value ->> '$.id' END AS upd_id,
    CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS del_id
  FROM k
),
r AS (
  SELECT *,
    CASE WHEN NOT key_ok THEN 'bad_key'
         WHEN op NOT IN ('update', 'delete') THEN NULL
         WHEN mod IS NULL OR mod NOT IN (SELECT module FROM field_mappings) THEN 'unmapped_module'
         WHEN op = 'update' AND upd_id IS NULL THEN 'bad_value'
         WHEN op = 'delete' AND del_id IS NULL THEN 'bad_value' END AS reason
  FROM d
)
SELECT topic, "partition", "offset",
  CASE WHEN reason IS NOT NULL THEN 'reject'
       WHEN op NOT IN ('update', 'delete') THEN 'skip'
       WHEN op = 'update' THEN 'upsert' ELSE 'delete' END AS action,
  reason,
  CASE WHEN key_ok THEN mod END AS module,
  CASE WHEN NOT key_ok THEN NULL WHEN op = 'update' THEN upd_id WHEN op = 'delete' THEN del_id END AS source_id
FROM r
