-- Module prefix and record number of every CRM record id.
SELECT id,
       split_part(id, 'x', 1) AS id_prefix,
       CASE WHEN regexp_matches(split_part(id, 'x', 2), '^[+-]?[0-9]+$')
            THEN TRY_CAST(split_part(id, 'x', 2) AS BIGINT) END AS record_number
FROM crm_records
