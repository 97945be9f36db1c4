-- CRM records after update commands: the last accepted command per id replaces the fields.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM request_messages
),
c AS (
  SELECT *, value ->> '$.id' AS target_id FROM m
  WHERE topic = 'req.update'
    AND json_type(key) = 'OBJECT'
    AND list_has_all(['username', 'module', 'userID', 'sessionID', 'nameOrId', 'nameOrIdFieldName', 'date'], json_keys(key))
    AND coalesce(json_type(key, '$.username'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(key, '$.module'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(key, '$.userID'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(key, '$.sessionID'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(key, '$.nameOrId'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(key, '$.nameOrIdFieldName'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(key, '$.date'), 'NULL') IN ('VARCHAR', 'NULL')
    AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
),
a AS (
  SELECT target_id, arg_max(value, ("timestamp", "partition", "offset", topic)) AS new_fields
  FROM c WHERE target_id IN (SELECT id FROM crm_records WHERE NOT deleted) GROUP BY target_id
)
SELECT r.id, r.module, coalesce(a.new_fields, r.fields) AS fields
FROM crm_records r LEFT JOIN a ON a.target_id = r.id
