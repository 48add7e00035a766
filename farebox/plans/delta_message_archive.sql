-- Every message of topic taxi-trips as it is, with the UTC date of its broker time.
SELECT key, value, topic, "partition", "offset", timestamp, timestampType,
       CAST(timezone('UTC', timestamp) AS DATE) AS archive_date
FROM trip_messages
WHERE topic = 'taxi-trips'
