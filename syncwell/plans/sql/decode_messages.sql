-- Change-message keys decoded against the fixed key schema, with the reason a key does not fit.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", key,
    CASE WHEN json_valid(key) THEN key END AS k
  FROM change_messages
),
r AS (
  SELECT *,
    CASE WHEN key IS NULL THEN 'null'
         WHEN k IS NULL THEN 'invalid_json'
         WHEN json_type(k) <> 'OBJECT' THEN 'not_object'
         WHEN NOT list_has_all(['operation', 'module'], json_keys(k)) THEN 'unknown_field'
         WHEN coalesce(json_type(k, '$.operation'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(k, '$.module'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type' END AS reason
  FROM m
)
SELECT topic, "partition", "offset",
  CASE WHEN reason IS NULL THEN k ->> '$.operation' END AS operation,
  CASE WHEN reason IS NULL THEN k ->> '$.module' END AS module,
  reason
FROM r
