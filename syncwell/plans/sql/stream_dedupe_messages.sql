-- The deduplicated topics a complete stream run writes: one row per position.
SELECT DISTINCT * FROM (
  SELECT topic, "partition", "offset", "timestamp", key, value FROM change_messages
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, value FROM request_messages
)
