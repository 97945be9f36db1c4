-- Dead letters: invalid lookups as plain text, failed revises as {elementType, element} JSON.
WITH prepared AS (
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
w AS (
  SELECT r.topic, r."partition", r."offset", r.action, r.userID, m.value,
    rr.create_method, rr.ticket_feed, coalesce(rr.write_module, r.module) AS write_module
  FROM routed r
  JOIN (SELECT DISTINCT topic, "partition", "offset", value FROM request_messages) m
    ON m.topic = r.topic AND m."partition" = r."partition" AND m."offset" = r."offset"
  LEFT JOIN routing_rules rr ON rr.request_module = r.module
  WHERE r.action IN ('create', 'revise')
),
s AS (
  SELECT *, json_merge_patch(value, '{"assigned_user_id":null,"element_type":null}')::VARCHAR AS stripped FROM w
),
i AS (SELECT *, substr(stripped, 2, length(stripped) - 2) AS inner_text FROM s)
SELECT topic, "partition", "offset",
  CASE WHEN action = 'create' THEN coalesce(create_method, 'create') ELSE 'revise' END AS method,
  write_module AS element_type,
  '{' || inner_text || CASE WHEN inner_text = '' THEN '' ELSE ',' END
    || '"assigned_user_id":' || coalesce(to_json(userID)::VARCHAR, 'null')
    || ',"element_type":' || coalesce(to_json(write_module)::VARCHAR, 'null') || '}' AS element,
  CASE WHEN action = 'create' THEN coalesce(ticket_feed, false) ELSE false END AS ticket_feed
FROM i
),
validated AS (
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
l AS (SELECT * FROM routed WHERE action = 'lookup')
SELECT l.topic, l."partition", l."offset",
  CASE WHEN nullif(l.module, '') IS NULL OR nullif(l.nameOrIdFieldName, '') IS NULL THEN 'Miss module field'
       WHEN nullif(l.nameOrId, '') IS NULL THEN 'Miss nameOrId field' END AS error,
  CASE WHEN nullif(l.module, '') IS NOT NULL THEN coalesce(r.read_module, l.module) END AS read_module,
  l.nameOrId AS search, l.nameOrIdFieldName AS name_field, nullif(l.date, '') AS at_time
FROM l LEFT JOIN routing_rules r ON r.request_module = nullif(l.module, '')
),
raw AS (SELECT DISTINCT topic, "partition", "offset", key, CASE WHEN json_valid(value) THEN value END AS value FROM request_messages),
live AS (SELECT id FROM crm_records WHERE NOT deleted),
failed AS (
  SELECT p.*, r.key FROM prepared p
  JOIN raw r ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" = p."offset"
  WHERE p.method = 'revise'
    AND (json_type(r.value, '$.id') IS DISTINCT FROM 'VARCHAR' OR (r.value ->> '$.id') NOT IN (SELECT id FROM live))
)
SELECT 'req.error' AS topic, v.topic AS request_topic, v."partition", v."offset", r.key, v.error AS value
FROM validated v
JOIN raw r ON r.topic = v.topic AND r."partition" = v."partition" AND r."offset" = v."offset"
WHERE v.error IS NOT NULL
UNION ALL
SELECT 'req.error', topic, "partition", "offset", key,
  json_object('elementType', element_type, 'element', element)::VARCHAR
FROM failed
