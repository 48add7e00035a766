-- uses: typed_trips
, hours AS (
  SELECT PULocationID, to_timestamp(floor(epoch(simulated_pickup_timestamp) / 3600) * 3600) AS window_start
  FROM trips
  WHERE simulated_pickup_timestamp IS NOT NULL
)
SELECT z.borough, h.window_start, h.window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS rides_count
FROM hours h LEFT JOIN taxi_zones z ON h.PULocationID = z.location_id
GROUP BY z.borough, h.window_start
