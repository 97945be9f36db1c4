-- Last accepted change per record with counts of updates and deletes.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
a AS (
  SELECT topic, "partition", "offset", "timestamp", key ->> '$.operation' AS op, key ->> '$.module' AS module,
    CASE WHEN key ->> '$.operation' = 'update' THEN value ->> '$.id' ELSE value ->> '$' END AS source_id,
    CASE WHEN key ->> '$.operation' = 'update' THEN value END AS val
  FROM m
  WHERE json_type(key) = 'OBJECT'
    AND list_has_all(['operation', 'module'], json_keys(key))
    AND json_type(key, '$.operation') = 'VARCHAR'
    AND json_type(key, '$.module') = 'VARCHAR'
    AND key ->> '$.module' IN (SELECT module FROM field_mappings)
    AND ((key ->> '$.operation' = 'update' AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR')
      OR (key ->> '$.operation' = 'delete' AND json_type(value) = 'VARCHAR'))
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY module, source_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC) AS rn,
    count(*) FILTER (WHERE op = 'update') OVER (PARTITION BY module, source_id) AS updates,
    count(*) FILTER (WHERE op = 'delete') OVER (PARTITION BY module, source_id) AS deletes
  FROM a
)
SELECT module, source_id, op AS last_operation, "timestamp" AS last_timestamp, "partition" AS last_partition,
  "offset" AS last_offset, val AS last_value, updates, deletes
FROM o WHERE rn = 1
