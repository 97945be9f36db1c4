-- Change topic rows with nulls replaced by the default topic, key and value.
SELECT coalesce(topic, 'simple_topic') AS topic,
       coalesce(key, 'mykey') AS key,
       coalesce(value, 'default_value') AS value
FROM change_messages
