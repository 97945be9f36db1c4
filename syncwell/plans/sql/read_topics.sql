-- Stored messages of the default topic list, copies included.
SELECT topic, "partition", "offset", "timestamp", key, value FROM change_messages
WHERE topic IN ('crm.changes', 'req.get', 'req.save')
UNION ALL
SELECT topic, "partition", "offset", "timestamp", key, value FROM request_messages
WHERE topic IN ('crm.changes', 'req.get', 'req.save')
