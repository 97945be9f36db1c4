-- Export rows of every sync body: updated records as JSON, deleted ids quoted.
WITH b AS (SELECT poll_id, CASE WHEN json_valid(body) THEN body END AS body FROM sync_responses),
o AS (SELECT * FROM b WHERE json_type(body) = 'OBJECT'),
u AS (SELECT poll_id, CAST(e.key AS INTEGER) AS pos, e.value AS elem
      FROM o, json_each(o.body, '$.updated') e WHERE json_type(o.body, '$.updated') = 'ARRAY'),
d AS (SELECT poll_id, CAST(e.key AS INTEGER) AS pos, e.value AS elem
      FROM o, json_each(o.body, '$.deleted') e WHERE json_type(o.body, '$.deleted') = 'ARRAY')
SELECT poll_id, 'updated' AS operation, pos, elem ->> '$.id' AS id, elem::VARCHAR AS record
FROM u WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.id') = 'VARCHAR'
UNION ALL
SELECT poll_id, 'deleted', pos, elem ->> '$', elem::VARCHAR FROM d WHERE json_type(elem) = 'VARCHAR'
