-- uses: typed_trips
SELECT passenger_count, CAST(count(*) AS BIGINT) AS rides_count
FROM trips
GROUP BY passenger_count
ORDER BY passenger_count NULLS FIRST
