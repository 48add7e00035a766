-- uses: typed_trips
, gaps AS (
  SELECT CASE
    WHEN isfinite(total_amount)
     AND (fare_amount IS NULL OR isfinite(fare_amount))
     AND (extra IS NULL OR isfinite(extra))
     AND (mta_tax IS NULL OR isfinite(mta_tax))
     AND (tip_amount IS NULL OR isfinite(tip_amount))
     AND (tolls_amount IS NULL OR isfinite(tolls_amount))
     AND (improvement_surcharge IS NULL OR isfinite(improvement_surcharge))
     AND (congestion_surcharge IS NULL OR isfinite(congestion_surcharge))
    THEN CAST(round(total_amount * 100.0) AS BIGINT)
       - (coalesce(CAST(round(fare_amount * 100.0) AS BIGINT), 0)
        + coalesce(CAST(round(extra * 100.0) AS BIGINT), 0)
        + coalesce(CAST(round(mta_tax * 100.0) AS BIGINT), 0)
        + coalesce(CAST(round(tip_amount * 100.0) AS BIGINT), 0)
        + coalesce(CAST(round(tolls_amount * 100.0) AS BIGINT), 0)
        + coalesce(CAST(round(improvement_surcharge * 100.0) AS BIGINT), 0)
        + coalesce(CAST(round(congestion_surcharge * 100.0) AS BIGINT), 0))
  END AS gap_cents
  FROM trips
)
SELECT gap_cents, CAST(count(*) AS BIGINT) AS rides_count
FROM gaps
GROUP BY gap_cents
