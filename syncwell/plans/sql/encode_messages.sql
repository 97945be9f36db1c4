-- Scalar columns of each CRM record as one JSON object, nulls kept.
SELECT id AS key,
  json_object('id', id, 'module', module, 'record_no', record_no, 'deleted', deleted,
              'assigned_user_id', assigned_user_id)::VARCHAR AS value
FROM crm_records
