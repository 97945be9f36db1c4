-- Gaps between consecutive present offsets of each topic partition.
WITH p AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM change_messages
    UNION ALL SELECT topic, "partition", "offset" FROM request_messages)
),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM p)
SELECT topic, "partition", "offset" AS after_offset, nxt AS before_offset, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
