-- uses: typed_trips
, steps AS (
  SELECT PULocationID, simulated_pickup_timestamp AS changed_at, 1 AS step
  FROM trips WHERE simulated_dropoff_datetime > simulated_pickup_timestamp
  UNION ALL
  SELECT PULocationID, simulated_dropoff_datetime, -1
  FROM trips WHERE simulated_dropoff_datetime > simulated_pickup_timestamp
),
changes AS (
  SELECT z.borough, s.changed_at, sum(s.step) AS step
  FROM steps s LEFT JOIN taxi_zones z ON s.PULocationID = z.location_id
  GROUP BY z.borough, s.changed_at
  HAVING sum(s.step) <> 0
)
SELECT borough, changed_at,
       CAST(sum(step) OVER (PARTITION BY borough ORDER BY changed_at) AS BIGINT) AS rides
FROM changes
