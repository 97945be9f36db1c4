-- Replica rows not pointed at by any resolved delete message.
WITH resolved AS (
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
d AS (
  SELECT topic, "partition", "offset", key ->> '$.module' AS module, value ->> '$' AS source_id
  FROM m
  WHERE json_type(key) = 'OBJECT' AND list_has_all(['operation', 'module'], json_keys(key))
    AND json_type(key, '$.operation') = 'VARCHAR' AND key ->> '$.operation' = 'delete'
    AND json_type(key, '$.module') = 'VARCHAR'
    AND key ->> '$.module' IN (SELECT module FROM field_mappings)
    AND json_type(value) = 'VARCHAR'
),
rep AS (
  SELECT r.id, r.module, r.record_no,
    json_extract_string(r.fields, '$."' || f.match_fields[1] || '"') AS source_id
  FROM replica_records r JOIN field_mappings f ON f.module = r.module
  WHERE json_valid(r.fields)
),
first AS (SELECT module, source_id, arg_min(id, record_no) AS target_id, min(record_no) AS target_record_no
          FROM rep WHERE source_id IS NOT NULL GROUP BY module, source_id)
SELECT d.topic, d."partition", d."offset", d.module, d.source_id, f.target_id, f.target_record_no
FROM d JOIN first f ON f.module = d.module AND f.source_id = d.source_id
)
SELECT id, module, record_no, fields FROM replica_records
WHERE id NOT IN (SELECT target_id FROM resolved)
