-- Service replies classified as errors or results.
WITH v AS (SELECT response_id, method, CASE WHEN json_valid(body) THEN body END AS body FROM service_responses),
c AS (
  SELECT response_id, method, body,
    body IS NULL
      OR coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.success') = 'BOOLEAN'
                  AND json_extract(body, '$.success')::VARCHAR = 'false', false) AS is_error
  FROM v
)
SELECT response_id, method, is_error,
  CASE WHEN NOT is_error AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.result')::VARCHAR END AS result,
  CASE WHEN is_error AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.error')::VARCHAR END AS error
FROM c
