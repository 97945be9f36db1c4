-- Change messages for catalogued records changed after the default start cursor.
SELECT r.id, 'crm.changes' AS topic,
  CASE WHEN r.deleted THEN 'delete' ELSE 'update' END AS operation,
  '{"operation":"' || CASE WHEN r.deleted THEN 'delete' ELSE 'update' END || '","module":"' || c.module || '"}' AS key,
  CASE WHEN r.deleted THEN to_json(r.id)::VARCHAR ELSE r.fields END AS value
FROM crm_records r JOIN module_catalog c ON split_part(r.id, 'x', 1) = c.id_prefix
WHERE r.modifiedtime > to_timestamp(1568194862)
