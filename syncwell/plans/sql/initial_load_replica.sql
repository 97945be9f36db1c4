-- Backfill rows: each live catalogued, mapped record's copy fields, the owner and the match field.
WITH live AS (
  SELECT r.id, r.fields, c.module, f.copy_fields, f.match_fields[1] AS match_field
  FROM crm_records r
  JOIN module_catalog c ON split_part(r.id, 'x', 1) = c.id_prefix
  JOIN field_mappings f ON f.module = c.module
  WHERE NOT r.deleted AND r.modifiedtime > to_timestamp(1568194862) AND json_valid(r.fields)
)
SELECT module, id AS source_id,
  to_json(map_from_entries(
    list_concat(
      list_filter(
        list_transform(copy_fields, lambda f: {'k': f, 'v': json_extract_string(fields, '$."' || f || '"')}),
        lambda e: e.k NOT IN ('assigned_user_id', match_field)),
      [{'k': 'assigned_user_id', 'v': '19x1'}],
      CASE WHEN match_field <> 'assigned_user_id' THEN [{'k': match_field, 'v': id}] ELSE [] END)
  ))::VARCHAR AS fields
FROM live
