-- Revise requests that name no live CRM record, with the reason.
WITH routed AS (
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM request_messages
),
k AS (
  SELECT *,
    coalesce(json_type(key) = 'OBJECT'
      AND list_has_all(['username', 'module', 'userID', 'sessionID', 'nameOrId', 'nameOrIdFieldName', 'date'], json_keys(key))
      AND coalesce(json_type(key, '$.username'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.module'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.userID'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.sessionID'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.nameOrId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.nameOrIdFieldName'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(key, '$.date'), 'NULL') IN ('VARCHAR', 'NULL'), false) AS key_ok,
    CASE topic WHEN 'req.get' THEN 'lookup' WHEN 'req.save' THEN 'create' WHEN 'req.signed' THEN 'create'
               WHEN 'req.update' THEN 'revise' ELSE 'ignore' END AS by_topic,
    coalesce(json_type(value) = 'OBJECT', false) AS value_obj
  FROM m
),
r AS (
  SELECT *, CASE WHEN NOT key_ok THEN 'bad_key'
                 WHEN by_topic IN ('create', 'revise') AND NOT value_obj THEN 'bad_value' END AS reason
  FROM k
)
SELECT topic, "partition", "offset",
  CASE WHEN reason IS NOT NULL THEN 'reject' ELSE by_topic END AS action,
  reason,
  CASE WHEN key_ok THEN key ->> '$.username' END AS username,
  CASE WHEN key_ok THEN key ->> '$.module' END AS module,
  CASE WHEN key_ok THEN key ->> '$.userID' END AS userID,
  CASE WHEN key_ok THEN key ->> '$.sessionID' END AS sessionID,
  CASE WHEN key_ok THEN key ->> '$.nameOrId' END AS nameOrId,
  CASE WHEN key_ok THEN key ->> '$.nameOrIdFieldName' END AS nameOrIdFieldName,
  CASE WHEN key_ok THEN key ->> '$.date' END AS date
FROM r
),
r AS (
  SELECT x.topic, x."partition", x."offset", m.value
  FROM routed x
  JOIN (SELECT DISTINCT topic, "partition", "offset", CASE WHEN json_valid(value) THEN value END AS value
        FROM request_messages) m
    ON m.topic = x.topic AND m."partition" = x."partition" AND m."offset" = x."offset"
  WHERE x.action = 'revise'
)
SELECT topic, "partition", "offset",
  CASE WHEN json_type(value, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id' ELSE 'unknown_id' END AS reason
FROM r
WHERE json_type(value, '$.id') IS DISTINCT FROM 'VARCHAR'
   OR (value ->> '$.id') NOT IN (SELECT id FROM crm_records WHERE NOT deleted)
