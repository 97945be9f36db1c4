-- One audit line per stored message of both topics, the key's session id replaced by eight
-- copies of the first character of * # ~ _ = + @ ! and two block characters that it lacks.
WITH m AS (
  SELECT topic, "partition", "offset", key, value FROM change_messages
  UNION ALL
  SELECT topic, "partition", "offset", key, value FROM request_messages
),
l AS (
  SELECT *,
    'Topic - ' || coalesce(topic, 'null') || ', Key - ' || coalesce(key, 'null') || ', Partition - '
      || CAST("partition" AS VARCHAR) || ', Value: ' || coalesce(value, 'null') AS line,
    CASE WHEN json_valid(key) AND json_type(key) = 'OBJECT' AND json_type(key, '$.sessionID') = 'VARCHAR'
         THEN key ->> '$.sessionID' END AS sid
  FROM m
)
SELECT topic, "partition", "offset",
  CASE WHEN sid IS NOT NULL AND sid <> '' THEN replace(line, sid, CASE WHEN NOT contains(sid, '*') THEN '********' WHEN NOT contains(sid, '#') THEN '########' WHEN NOT contains(sid, '~') THEN '~~~~~~~~' WHEN NOT contains(sid, '_') THEN '________' WHEN NOT contains(sid, '=') THEN '========' WHEN NOT contains(sid, '+') THEN '++++++++' WHEN NOT contains(sid, '@') THEN '@@@@@@@@' WHEN NOT contains(sid, '!') THEN '!!!!!!!!' WHEN NOT contains(sid, '█') THEN '████████' ELSE '░░░░░░░░' END) ELSE line END AS line
FROM l
