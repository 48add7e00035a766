-- Per topic partition: messages, distinct offsets and redelivered copies.
SELECT topic, "partition",
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT "offset") AS BIGINT) AS distinct_offsets,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS redelivered
FROM trip_messages
GROUP BY topic, "partition"
