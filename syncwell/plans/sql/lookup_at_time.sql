-- Valid lookups with a date: matches whose creation second equals the date read as UTC.
WITH v AS (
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
cover AS (
  SELECT read_module, write_module AS rmod FROM routing_rules
  UNION SELECT DISTINCT read_module, read_module FROM v WHERE read_module IS NOT NULL
),
req AS (
  SELECT v.*, c.rmod FROM v JOIN cover c ON c.read_module = v.read_module
  WHERE v.error IS NULL AND v.at_time IS NOT NULL
),
recs AS (SELECT id, module, createdtime, fields FROM crm_records WHERE NOT deleted AND json_valid(fields))
SELECT DISTINCT req.topic, req."partition", req."offset", recs.id AS record_id
FROM req JOIN recs ON recs.module = req.rmod
WHERE (recs.id = req.search
       OR json_extract_string(recs.fields, '$."' || replace(req.name_field, '"', '\"') || '"') = req.search)
  AND regexp_matches(req.at_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND epoch(date_trunc('second', recs.createdtime)) = epoch(TRY_CAST(req.at_time || '+00' AS TIMESTAMPTZ))
