-- uses: typed_trips
SELECT 'VendorID' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_VendorID, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_VendorID, ' ')) > 0 AND VendorID IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'tpep_pickup_datetime' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_tpep_pickup_datetime, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_tpep_pickup_datetime, ' ')) > 0 AND tpep_pickup_datetime IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'tpep_dropoff_datetime' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_tpep_dropoff_datetime, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_tpep_dropoff_datetime, ' ')) > 0 AND tpep_dropoff_datetime IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'passenger_count' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_passenger_count, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_passenger_count, ' ')) > 0 AND passenger_count IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'trip_distance' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_trip_distance, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_trip_distance, ' ')) > 0 AND trip_distance IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'RatecodeID' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_RatecodeID, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_RatecodeID, ' ')) > 0 AND RatecodeID IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'PULocationID' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_PULocationID, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_PULocationID, ' ')) > 0 AND PULocationID IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'DOLocationID' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_DOLocationID, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_DOLocationID, ' ')) > 0 AND DOLocationID IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'payment_type' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_payment_type, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_payment_type, ' ')) > 0 AND payment_type IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'fare_amount' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_fare_amount, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_fare_amount, ' ')) > 0 AND fare_amount IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'extra' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_extra, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_extra, ' ')) > 0 AND extra IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'mta_tax' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_mta_tax, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_mta_tax, ' ')) > 0 AND mta_tax IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'tip_amount' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_tip_amount, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_tip_amount, ' ')) > 0 AND tip_amount IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'tolls_amount' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_tolls_amount, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_tolls_amount, ' ')) > 0 AND tolls_amount IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'improvement_surcharge' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_improvement_surcharge, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_improvement_surcharge, ' ')) > 0 AND improvement_surcharge IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'total_amount' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_total_amount, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_total_amount, ' ')) > 0 AND total_amount IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'congestion_surcharge' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_congestion_surcharge, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_congestion_surcharge, ' ')) > 0 AND congestion_surcharge IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'simulated_pickup_timestamp' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_simulated_pickup_timestamp, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_simulated_pickup_timestamp, ' ')) > 0 AND simulated_pickup_timestamp IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'simulated_dropoff_datetime' AS field,
       CAST(count(*) FILTER (WHERE length(trim(t_simulated_dropoff_datetime, ' ')) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(trim(t_simulated_dropoff_datetime, ' ')) > 0 AND simulated_dropoff_datetime IS NULL) AS BIGINT) AS invalid
FROM checked
UNION ALL
SELECT 'taxiTripRecord' AS field,
       CAST(count(*) FILTER (WHERE length(payload) > 0) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE length(payload) > 0 AND t_VendorID IS NULL AND t_tpep_pickup_datetime IS NULL AND t_tpep_dropoff_datetime IS NULL AND t_passenger_count IS NULL AND t_trip_distance IS NULL AND t_RatecodeID IS NULL AND t_store_and_fwd_flag IS NULL AND t_PULocationID IS NULL AND t_DOLocationID IS NULL AND t_payment_type IS NULL AND t_fare_amount IS NULL AND t_extra IS NULL AND t_mta_tax IS NULL AND t_tip_amount IS NULL AND t_tolls_amount IS NULL AND t_improvement_surcharge IS NULL AND t_total_amount IS NULL AND t_congestion_surcharge IS NULL AND t_simulated_pickup_timestamp IS NULL AND t_simulated_dropoff_datetime IS NULL) AS BIGINT) AS invalid
FROM checked
