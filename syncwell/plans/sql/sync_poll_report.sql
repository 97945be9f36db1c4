-- Per sync poll: body status and counts of updated, deleted and catalog-dropped entries.
WITH b AS (
  SELECT poll_id, polled_at, body AS raw, CASE WHEN json_valid(body) THEN body END AS body FROM sync_responses
),
s AS (
  SELECT poll_id, polled_at, body,
    CASE WHEN raw IS NULL THEN 'null_body' WHEN body IS NULL THEN 'invalid_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status
  FROM b
),
o AS (SELECT * FROM s WHERE status = 'ok'),
u AS (SELECT poll_id, e.value AS elem FROM o, json_each(o.body, '$.updated') e WHERE json_type(o.body, '$.updated') = 'ARRAY'),
d AS (SELECT poll_id, e.value AS elem FROM o, json_each(o.body, '$.deleted') e WHERE json_type(o.body, '$.deleted') = 'ARRAY'),
ent AS (
  SELECT poll_id, 0 AS phase, elem ->> '$.id' AS id FROM u WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.id') = 'VARCHAR'
  UNION ALL
  SELECT poll_id, 1, elem ->> '$' FROM d WHERE json_type(elem) = 'VARCHAR'
),
c AS (
  SELECT poll_id, count(*) FILTER (WHERE phase = 0) AS updates, count(*) FILTER (WHERE phase = 1) AS deletes,
    count(*) FILTER (WHERE split_part(id, 'x', 1) NOT IN (SELECT id_prefix FROM module_catalog)) AS dropped
  FROM ent GROUP BY poll_id
)
SELECT s.poll_id, s.polled_at, s.status, coalesce(c.updates, 0) AS updates, coalesce(c.deletes, 0) AS deletes,
  coalesce(c.dropped, 0) AS dropped
FROM s LEFT JOIN c ON c.poll_id = s.poll_id
