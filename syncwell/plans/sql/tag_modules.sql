-- Records whose id prefix is catalogued, with the catalog module.
SELECT r.id, split_part(r.id, 'x', 1) AS id_prefix, c.module AS tagged_module
FROM crm_records r JOIN module_catalog c ON split_part(r.id, 'x', 1) = c.id_prefix
