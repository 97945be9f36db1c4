-- Failed service replies per method and error code.
WITH v AS (SELECT method, CASE WHEN json_valid(body) THEN body END AS body, body IS NULL AS missing FROM service_responses),
e AS (
  SELECT method, body FROM v
  WHERE body IS NULL
     OR coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.success') = 'BOOLEAN'
                 AND json_extract(body, '$.success')::VARCHAR = 'false', false)
)
SELECT method,
  CASE WHEN json_type(body, '$.error') = 'OBJECT' AND json_type(body, '$.error.code') = 'VARCHAR'
       THEN body ->> '$.error.code' END AS error_code,
  count(*) AS responses
FROM e GROUP BY ALL
