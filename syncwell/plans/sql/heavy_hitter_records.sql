-- Records holding at least 1% of all accepted change messages, with their counts.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
d AS (
  SELECT key ->> '$.operation' AS op, key ->> '$.module' AS module,
    CASE WHEN key ->> '$.operation' = 'update' THEN value ->> '$.id' ELSE value ->> '$' END AS source_id
  FROM m
  WHERE json_type(key) = 'OBJECT'
    AND list_has_all(['operation', 'module'], json_keys(key))
    AND json_type(key, '$.operation') = 'VARCHAR'
    AND json_type(key, '$.module') = 'VARCHAR'
    AND key ->> '$.module' IN (SELECT module FROM field_mappings)
    AND ((key ->> '$.operation' = 'update' AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR')
      OR (key ->> '$.operation' = 'delete' AND json_type(value) = 'VARCHAR'))
),
c AS (SELECT module, source_id, count(*) AS messages FROM d GROUP BY module, source_id)
SELECT module, source_id, CAST(messages AS DOUBLE) AS approx_messages
FROM c WHERE messages >= 0.01 * (SELECT sum(messages) FROM c)
