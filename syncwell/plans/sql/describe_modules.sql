-- Distinct (module, id prefix, field name) over all records.
SELECT DISTINCT module, split_part(id, 'x', 1) AS id_prefix, unnest(json_keys(fields)) AS field
FROM (SELECT module, id, CASE WHEN json_valid(fields) THEN fields END AS fields FROM crm_records)
WHERE json_type(fields) = 'OBJECT'
