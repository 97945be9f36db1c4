-- Current fields of each id named in the sync bodies; null when missing or deleted.
WITH log AS (
  SELECT poll_id, phase, pos, id FROM (
    WITH b AS (SELECT poll_id, CASE WHEN json_valid(body) THEN body END AS body FROM sync_responses),
    o AS (SELECT * FROM b WHERE json_type(body) = 'OBJECT'),
    u AS (SELECT poll_id, 0 AS phase, CAST(e.key AS INTEGER) AS pos, e.value AS elem
          FROM o, json_each(o.body, '$.updated') e WHERE json_type(o.body, '$.updated') = 'ARRAY'),
    d AS (SELECT poll_id, 1 AS phase, CAST(e.key AS INTEGER) AS pos, e.value AS elem
          FROM o, json_each(o.body, '$.deleted') e WHERE json_type(o.body, '$.deleted') = 'ARRAY')
    SELECT poll_id, phase, pos, elem ->> '$.id' AS id FROM u
    WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.id') = 'VARCHAR'
    UNION ALL
    SELECT poll_id, phase, pos, elem ->> '$' FROM d WHERE json_type(elem) = 'VARCHAR'
  )
)
SELECT log.poll_id, log.phase, log.pos, log.id, r.fields AS record
FROM log LEFT JOIN crm_records r ON r.id = log.id AND NOT r.deleted
