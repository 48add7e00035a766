-- Key, broker time and payload of each message of topic taxi-trips as text.
-- Payload bytes of an invalid UTF-8 sequence each become U+FFFD; the broker time
-- is UTC text with the fraction's trailing zeros dropped.
SELECT
  CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
  strftime("timestamp", '%Y-%m-%d %H:%M:%S')
    || CASE WHEN microsecond("timestamp") % 1000000 <> 0
            THEN '.' || rtrim(lpad(CAST(microsecond("timestamp") % 1000000 AS VARCHAR), 6, '0'), '0')
            ELSE '' END AS "timestamp",
  CASE
    WHEN value IS NULL THEN NULL
    WHEN regexp_matches(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]') THEN
      replace(replace(replace(replace(replace(replace(
        regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
        '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)), '\x22', '"'), '\x27', ''''), '\x5C', '\')
    ELSE decode(value)
  END AS value
FROM trip_messages
WHERE topic = 'taxi-trips'
