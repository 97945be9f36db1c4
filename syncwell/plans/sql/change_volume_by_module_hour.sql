-- Change messages per UTC hour, module and operation, with distinct record ids.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN json_valid(key) THEN key END AS k,
    CASE WHEN json_valid(value) THEN value END AS v
  FROM change_messages
),
d AS (
  SELECT *, k ->> '$.operation' AS operation, k ->> '$.module' AS module,
    CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.id') = 'VARCHAR' THEN v ->> '$.id'
         WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END AS rid
  FROM m
  WHERE json_type(k) = 'OBJECT'
    AND list_has_all(['operation', 'module'], json_keys(k))
    AND coalesce(json_type(k, '$.operation'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(k, '$.module'), 'NULL') IN ('VARCHAR', 'NULL')
)
SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, module, operation,
  count(*) AS messages, count(DISTINCT rid) AS distinct_records
FROM d GROUP BY ALL
