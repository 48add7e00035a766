-- uses: typed_trips
SELECT CASE WHEN isfinite(total_amount) THEN floor(total_amount / 5.0) * 5.0 END AS bin_start,
       CAST(count(*) AS BIGINT) AS rides_count
FROM trips
GROUP BY 1
