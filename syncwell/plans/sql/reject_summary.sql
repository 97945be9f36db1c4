-- Rejected change and request messages per source, topic and reason.
WITH cm AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
ck AS (
  SELECT *, coalesce(json_type(key) = 'OBJECT' AND list_has_all(['operation', 'module'], json_keys(key))
             AND json_type(key, '$.operation') = 'VARCHAR'
             AND coalesce(json_type(key, '$.module'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS key_ok
  FROM cm
),
cr AS (
  SELECT topic,
    CASE WHEN NOT key_ok THEN 'bad_key'
         WHEN key ->> '$.operation' NOT IN ('update', 'delete') THEN NULL
         WHEN key ->> '$.module' IS NULL OR key ->> '$.module' NOT IN (SELECT module FROM field_mappings) THEN 'unmapped_module'
         WHEN key ->> '$.operation' = 'update' AND NOT coalesce(json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR', false) THEN 'bad_value'
         WHEN key ->> '$.operation' = 'delete' AND NOT coalesce(json_type(value) = 'VARCHAR', false) THEN 'bad_value' END AS reason
  FROM ck
),
rm AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM request_messages
),
rk AS (
  SELECT topic,
    coalesce(json_type(key) = 'OBJECT'
      AND list_has_all(['username', 'module', 'userID', 'sessionID', 'nameOrId', 'nameOrIdFieldName', 'date'], json_keys(key))
      AND coalesce(json_type(key, '$.username'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.module'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.userID'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.sessionID'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.nameOrId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.nameOrIdFieldName'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.date'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS key_ok,
    topic IN ('req.save', 'req.signed', 'req.update') AS is_write,
    coalesce(json_type(value) = 'OBJECT', false) AS value_obj
  FROM rm
),
rr AS (
  SELECT topic, CASE WHEN NOT key_ok THEN 'bad_key' WHEN is_write AND NOT value_obj THEN 'bad_value' END AS reason
  FROM rk
)
SELECT 'change' AS source, topic, reason, count(*) AS messages FROM cr WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'request', topic, reason, count(*) FROM rr WHERE reason IS NOT NULL GROUP BY ALL
