-- uses: typed_trips
, counts AS (
  SELECT PULocationID, CAST(count(*) AS BIGINT) AS rides_count FROM trips GROUP BY PULocationID
)
SELECT c.PULocationID, z.borough, z.zone, c.rides_count
FROM counts c LEFT JOIN taxi_zones z ON c.PULocationID = z.location_id
