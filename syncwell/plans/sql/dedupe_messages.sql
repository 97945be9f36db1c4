-- One row per message position of both topic tables (copies are equal in every column).
SELECT DISTINCT * FROM (
  SELECT topic, "partition", "offset", "timestamp", key, value FROM change_messages
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, value FROM request_messages
)
