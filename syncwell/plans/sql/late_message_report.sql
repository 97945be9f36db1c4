-- Messages stamped earlier than an earlier-offset message of the same topic partition.
WITH p AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM change_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM request_messages)
),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM p
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM w WHERE "timestamp" < prior_max
