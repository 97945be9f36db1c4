-- One message per fitting inbox file: the nine schema fields in order, nulls written.
WITH b AS (
  SELECT path, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body FROM activity_docs
),
v AS (SELECT path, CASE WHEN json_valid(body) THEN body END AS j FROM b),
ok AS (
  SELECT * FROM v
  WHERE json_type(j) = 'OBJECT'
    AND list_has_all(['SquareId', 'TimeInterval', 'CountryCode', 'SmsInActivity', 'SmsOutActivity', 'CallInActivity', 'CallOutActivity', 'InternetTrafficActivity', 'user'], json_keys(j))
    AND coalesce(json_type(j, '$.user'), 'NULL') IN ('NULL', 'OBJECT')
    AND (coalesce(json_type(j, '$.user'), 'NULL') = 'NULL'
         OR list_has_all(['firstName', 'lastName'], json_keys(j, '$.user')))
    AND coalesce(json_type(j, '$.user.firstName'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.user.lastName'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.SquareId'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.TimeInterval'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.CountryCode'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.SmsInActivity'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.SmsOutActivity'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.CallInActivity'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.CallOutActivity'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(j, '$.InternetTrafficActivity'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
)
SELECT path, 'simple_topic' AS topic, 'mykey' AS key,
  json_object('SquareId', j ->> '$.SquareId', 'TimeInterval', j ->> '$.TimeInterval', 'CountryCode', j ->> '$.CountryCode', 'SmsInActivity', j ->> '$.SmsInActivity', 'SmsOutActivity', j ->> '$.SmsOutActivity', 'CallInActivity', j ->> '$.CallInActivity', 'CallOutActivity', j ->> '$.CallOutActivity', 'InternetTrafficActivity', j ->> '$.InternetTrafficActivity', 'user', CASE WHEN json_type(j, '$.user') = 'OBJECT' THEN json_object('firstName', j ->> '$.user.firstName', 'lastName', j ->> '$.user.lastName') END)::VARCHAR AS value
FROM ok
