-- Requests per caller and action, rejected requests left out.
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
a AS (
  SELECT key ->> '$.userID' AS userID, by_topic AS action FROM k
  WHERE key_ok AND NOT (by_topic IN ('create', 'revise') AND NOT value_obj)
)
SELECT userID, count(*) AS requests,
  count(*) FILTER (WHERE action = 'lookup') AS lookups,
  count(*) FILTER (WHERE action = 'create') AS creates,
  count(*) FILTER (WHERE action = 'revise') AS revises,
  count(*) FILTER (WHERE action = 'ignore') AS ignored
FROM a GROUP BY userID
