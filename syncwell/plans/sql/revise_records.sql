-- CRM records after revise commands: per record and field the last accepted value sent wins.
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
raw AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", CASE WHEN json_valid(value) THEN value END AS value FROM request_messages),
live AS (SELECT id FROM crm_records WHERE NOT deleted),
cmd AS (
  SELECT m.topic, m."partition", m."offset", m."timestamp", m.value, m.value ->> '$.id' AS target
  FROM routed x JOIN raw m ON m.topic = x.topic AND m."partition" = x."partition" AND m."offset" = x."offset"
  WHERE x.action = 'revise' AND json_type(m.value, '$.id') = 'VARCHAR'
    AND (m.value ->> '$.id') IN (SELECT id FROM live)
),
sends AS (
  SELECT target AS id, e.key AS field, e.value AS v, "timestamp", "partition", "offset", topic
  FROM cmd, json_each(cmd.value) e WHERE e.key <> 'id'
),
last AS (SELECT id, field, arg_max(v, ("timestamp", "partition", "offset", topic)) AS v FROM sends GROUP BY id, field),
stored AS (
  SELECT r.id, e.key AS field, e.value AS v
  FROM crm_records r, json_each(r.fields) e WHERE r.id IN (SELECT id FROM last)
),
merged AS (
  SELECT s.id, s.field, s.v FROM stored s LEFT JOIN last l ON l.id = s.id AND l.field = s.field WHERE l.id IS NULL
  UNION ALL
  SELECT id, field, v FROM last
),
objs AS (SELECT id, json_group_object(field, v) AS fields FROM merged GROUP BY id)
SELECT r.id, r.module, coalesce(o.fields::VARCHAR, r.fields) AS fields
FROM crm_records r LEFT JOIN objs o ON o.id = r.id
