-- Every message of topic taxi-trips, byte for byte, as often as it arrived.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM trip_messages
WHERE topic = 'taxi-trips'
