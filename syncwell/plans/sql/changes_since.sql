-- Records changed after the default start cursor, as the sync call reports them.
SELECT id, module,
       CASE WHEN deleted THEN 'delete' ELSE 'update' END AS operation,
       modifiedtime,
       CASE WHEN NOT deleted THEN fields END AS fields
FROM crm_records
WHERE modifiedtime > to_timestamp(1568194862)
