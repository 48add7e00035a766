-- Messages of topic taxi-trips per minute of broker time minus simulated pickup time.
WITH msg AS (
  SELECT
    "timestamp",
    CASE
      WHEN value IS NULL THEN NULL
      WHEN regexp_matches(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]') THEN
        replace(replace(replace(replace(replace(replace(
          regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
          '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)), '\x22', '"'), '\x27', ''''), '\x5C', '\')
      ELSE decode(value)
    END AS payload
  FROM trip_messages
  WHERE topic = 'taxi-trips'
), timed AS (
  SELECT
    "timestamp",
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
      json_extract_string(payload, '$.simulated_pickup_timestamp') END AS t
  FROM msg
), parsed AS (
  SELECT "timestamp",
    CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN timezone('UTC', try_strptime(t, '%Y-%m-%d %H:%M:%S')) END AS event_time
  FROM timed
)
SELECT CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 60000000.0) AS DOUBLE) AS lateness_min,
       CAST(count(*) AS BIGINT) AS messages
FROM parsed
GROUP BY 1
