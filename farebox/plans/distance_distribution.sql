-- uses: typed_trips
SELECT CASE WHEN isfinite(trip_distance) THEN floor(trip_distance / 1.0) * 1.0 END AS bin_start,
       CAST(count(*) AS BIGINT) AS rides_count
FROM trips
GROUP BY 1
