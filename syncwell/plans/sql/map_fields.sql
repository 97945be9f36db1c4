-- Replica field set of every accepted update: copy fields as text, then the owner, then the match field.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN json_valid(key) THEN key END AS key,
    CASE WHEN json_valid(value) THEN value END AS value
  FROM change_messages
),
u AS (
  SELECT m.topic, m."partition", m."offset", m.key ->> '$.module' AS module, m.value ->> '$.id' AS source_id,
    m.value, f.copy_fields, f.match_fields[1] AS match_field
  FROM m JOIN field_mappings f ON f.module = m.key ->> '$.module'
  WHERE json_type(m.key) = 'OBJECT' AND list_has_all(['operation', 'module'], json_keys(m.key))
    AND json_type(m.key, '$.operation') = 'VARCHAR' AND m.key ->> '$.operation' = 'update'
    AND json_type(m.key, '$.module') = 'VARCHAR'
    AND json_type(m.value) = 'OBJECT' AND json_type(m.value, '$.id') = 'VARCHAR'
)
SELECT topic, "partition", "offset", module, source_id,
  to_json(map_from_entries(
    list_concat(
      list_filter(
        list_transform(copy_fields, lambda f: {'k': f, 'v': CASE WHEN json_type(value, '$."' || f || '"') IN ('OBJECT', 'ARRAY')
                                                               THEN json_extract(value, '$."' || f || '"')::VARCHAR
                                                               ELSE json_extract_string(value, '$."' || f || '"') END}),
        lambda e: e.k NOT IN ('assigned_user_id', match_field)),
      [{'k': 'assigned_user_id', 'v': '19x1'}],
      CASE WHEN match_field <> 'assigned_user_id' THEN [{'k': match_field, 'v': source_id}] ELSE [] END)
  ))::VARCHAR AS fields
FROM u
