-- Every live or linked (module, source id) classified as same, differs, missing, duplicate or orphan.
WITH live AS (
  SELECT c.module, r.id AS source_id, r.fields, f.copy_fields, f.match_fields[1] AS match_field
  FROM crm_records r
  JOIN module_catalog c ON split_part(r.id, 'x', 1) = c.id_prefix
  JOIN field_mappings f ON f.module = c.module
  WHERE NOT r.deleted
),
linked AS (
  SELECT r.module, json_extract_string(r.fields, '$."' || f.match_fields[1] || '"') AS source_id, r.fields
  FROM replica_records r JOIN field_mappings f ON f.module = r.module
  WHERE json_valid(r.fields)
),
agg AS (SELECT module, source_id, count(*) AS replica_rows, any_value(fields) AS rep_fields
        FROM linked WHERE source_id IS NOT NULL GROUP BY module, source_id),
j AS (
  SELECT coalesce(l.module, a.module) AS module, coalesce(l.source_id, a.source_id) AS source_id,
    l.source_id IS NOT NULL AS is_live, coalesce(a.replica_rows, 0) AS replica_rows,
    l.fields, l.copy_fields, l.match_field, a.rep_fields
  FROM live l FULL OUTER JOIN agg a ON a.module = l.module AND a.source_id = l.source_id
),
d AS (
  SELECT *, CASE WHEN is_live AND replica_rows = 1 THEN list_sort(list_filter(copy_fields, lambda f:
      f <> match_field AND (
        CASE WHEN json_type(fields, '$."' || f || '"') IN ('OBJECT', 'ARRAY') THEN json_extract(fields, '$."' || f || '"')::VARCHAR
             ELSE json_extract_string(fields, '$."' || f || '"') END
      ) IS DISTINCT FROM (
        CASE WHEN json_type(rep_fields, '$."' || f || '"') IN ('OBJECT', 'ARRAY') THEN json_extract(rep_fields, '$."' || f || '"')::VARCHAR
             ELSE json_extract_string(rep_fields, '$."' || f || '"') END
      ))) ELSE [] END AS diffs
  FROM j
)
SELECT module, source_id,
  CASE WHEN NOT is_live THEN 'orphan' WHEN replica_rows = 0 THEN 'missing' WHEN replica_rows >= 2 THEN 'duplicate'
       WHEN len(diffs) > 0 THEN 'differs' ELSE 'same' END AS status,
  replica_rows,
  CASE WHEN is_live AND replica_rows = 1 AND len(diffs) > 0 THEN diffs ELSE [] END AS differing_fields
FROM d
