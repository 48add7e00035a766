-- uses: typed_trips
, starts AS (
  SELECT passenger_count, to_timestamp(floor(epoch(simulated_pickup_timestamp) / 600) * 600 - k * 600) AS window_start
  FROM trips, (VALUES (0), (1), (2)) AS shifts(k)
  WHERE simulated_pickup_timestamp IS NOT NULL
)
SELECT passenger_count, window_start, window_start + INTERVAL 30 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS count
FROM starts
GROUP BY passenger_count, window_start
