-- Contacts whose e-mail ends with @corp.test or whose last name is Velo, deleted ones excluded.
SELECT id, module, fields FROM crm_records
WHERE module = 'Contacts' AND NOT deleted AND json_valid(fields)
  AND (coalesce(json_extract_string(fields, '$.email') LIKE '%@corp.test' ESCAPE '\', false)
       OR coalesce(json_extract_string(fields, '$.lastname') = 'Velo', false))
