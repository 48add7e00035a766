-- uses: typed_trips
, measure_defs(measure, width, threshold) AS (
  VALUES ('trip_distance', 1.0, 3.0), ('duration_mins', 5.0, 20.0), ('total_amount', 5.0, CAST(NULL AS DOUBLE))
), vals AS (
  SELECT 'trip_distance' AS measure, trip_distance AS x FROM trips WHERE isfinite(trip_distance)
  UNION ALL SELECT 'duration_mins', duration_mins FROM trips WHERE isfinite(duration_mins)
  UNION ALL SELECT 'total_amount', total_amount FROM trips WHERE isfinite(total_amount)
), means AS (
  SELECT measure, count(*) AS n, avg(x) AS mu FROM vals GROUP BY measure
), moments AS (
  SELECT v.measure, avg(power(v.x - m.mu, 2)) AS m2, avg(power(v.x - m.mu, 3)) AS m3
  FROM vals v JOIN means m USING (measure) GROUP BY v.measure
), bins AS (
  SELECT v.measure, floor(v.x / d.width) * d.width AS bin, count(*) AS c
  FROM vals v JOIN measure_defs d USING (measure) GROUP BY 1, 2
), busiest AS (
  SELECT measure, bin FROM (
    SELECT measure, bin, row_number() OVER (PARTITION BY measure ORDER BY c DESC, bin ASC) AS rn FROM bins
  ) WHERE rn = 1
), below AS (
  SELECT v.measure, count(*) FILTER (WHERE v.x < d.threshold) AS b
  FROM vals v JOIN measure_defs d USING (measure) GROUP BY v.measure
)
SELECT d.measure,
       CAST(coalesce(m.n, 0) AS BIGINT) AS n,
       CASE WHEN coalesce(m.n, 0) > 0 AND mo.m2 > 0 THEN mo.m3 / power(mo.m2, 1.5) END AS skewness,
       CAST(d.threshold AS DOUBLE) AS threshold,
       CASE WHEN coalesce(m.n, 0) > 0 AND d.threshold IS NOT NULL THEN b.b / m.n END AS share_below,
       CAST(bu.bin AS DOUBLE) AS busiest_bin_start
FROM measure_defs d
LEFT JOIN means m USING (measure)
LEFT JOIN moments mo USING (measure)
LEFT JOIN below b USING (measure)
LEFT JOIN busiest bu USING (measure)
