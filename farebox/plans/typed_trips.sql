-- Typed trips of topic taxi-trips, the common start of every trip query.
-- msg: payload bytes as UTF-8 text; each byte of an invalid sequence becomes U+FFFD.
msg AS (
  SELECT
    CASE
      WHEN value IS NULL THEN NULL
      WHEN regexp_matches(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]') THEN
        replace(replace(replace(replace(replace(replace(
          regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g'),
          '\x0A', chr(10)), '\x0D', chr(13)), '\x09', chr(9)), '\x22', '"'), '\x27', ''''), '\x5C', '\')
      ELSE decode(value)
    END AS payload
  FROM trip_messages
  WHERE topic = 'taxi-trips'
),
-- obj: the payload when it is one JSON object; anything else parses to no fields.
parsed AS (
  SELECT payload, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
  FROM msg
),
texts AS (
  SELECT
    payload,
    json_extract_string(obj, '$.VendorID') AS t_VendorID,
    json_extract_string(obj, '$.tpep_pickup_datetime') AS t_tpep_pickup_datetime,
    json_extract_string(obj, '$.tpep_dropoff_datetime') AS t_tpep_dropoff_datetime,
    json_extract_string(obj, '$.passenger_count') AS t_passenger_count,
    json_extract_string(obj, '$.trip_distance') AS t_trip_distance,
    json_extract_string(obj, '$.RatecodeID') AS t_RatecodeID,
    json_extract_string(obj, '$.store_and_fwd_flag') AS t_store_and_fwd_flag,
    json_extract_string(obj, '$.PULocationID') AS t_PULocationID,
    json_extract_string(obj, '$.DOLocationID') AS t_DOLocationID,
    json_extract_string(obj, '$.payment_type') AS t_payment_type,
    json_extract_string(obj, '$.fare_amount') AS t_fare_amount,
    json_extract_string(obj, '$.extra') AS t_extra,
    json_extract_string(obj, '$.mta_tax') AS t_mta_tax,
    json_extract_string(obj, '$.tip_amount') AS t_tip_amount,
    json_extract_string(obj, '$.tolls_amount') AS t_tolls_amount,
    json_extract_string(obj, '$.improvement_surcharge') AS t_improvement_surcharge,
    json_extract_string(obj, '$.total_amount') AS t_total_amount,
    json_extract_string(obj, '$.congestion_surcharge') AS t_congestion_surcharge,
    json_extract_string(obj, '$.simulated_pickup_timestamp') AS t_simulated_pickup_timestamp,
    json_extract_string(obj, '$.simulated_dropoff_datetime') AS t_simulated_dropoff_datetime
  FROM parsed
),
checked AS (
  SELECT
    *,
    TRY_CAST(regexp_extract(trim(t_VendorID, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS VendorID,
    CASE WHEN regexp_matches(t_tpep_pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN timezone('UTC', try_strptime(t_tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) END AS tpep_pickup_datetime,
    CASE WHEN regexp_matches(t_tpep_dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN timezone('UTC', try_strptime(t_tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')) END AS tpep_dropoff_datetime,
    TRY_CAST(regexp_extract(trim(t_passenger_count, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS passenger_count,
    CASE WHEN regexp_matches(trim(t_trip_distance, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_trip_distance, ' ') AS DOUBLE) END AS trip_distance,
    TRY_CAST(regexp_extract(trim(t_RatecodeID, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS RatecodeID,
    t_store_and_fwd_flag AS store_and_fwd_flag,
    TRY_CAST(regexp_extract(trim(t_PULocationID, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS PULocationID,
    TRY_CAST(regexp_extract(trim(t_DOLocationID, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS DOLocationID,
    TRY_CAST(regexp_extract(trim(t_payment_type, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS payment_type,
    CASE WHEN regexp_matches(trim(t_fare_amount, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_fare_amount, ' ') AS DOUBLE) END AS fare_amount,
    CASE WHEN regexp_matches(trim(t_extra, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_extra, ' ') AS DOUBLE) END AS extra,
    CASE WHEN regexp_matches(trim(t_mta_tax, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_mta_tax, ' ') AS DOUBLE) END AS mta_tax,
    CASE WHEN regexp_matches(trim(t_tip_amount, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_tip_amount, ' ') AS DOUBLE) END AS tip_amount,
    CASE WHEN regexp_matches(trim(t_tolls_amount, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_tolls_amount, ' ') AS DOUBLE) END AS tolls_amount,
    CASE WHEN regexp_matches(trim(t_improvement_surcharge, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_improvement_surcharge, ' ') AS DOUBLE) END AS improvement_surcharge,
    CASE WHEN regexp_matches(trim(t_total_amount, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_total_amount, ' ') AS DOUBLE) END AS total_amount,
    CASE WHEN regexp_matches(trim(t_congestion_surcharge, ' '), '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$') THEN TRY_CAST(trim(t_congestion_surcharge, ' ') AS DOUBLE) END AS congestion_surcharge,
    CASE WHEN regexp_matches(t_simulated_pickup_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN timezone('UTC', try_strptime(t_simulated_pickup_timestamp, '%Y-%m-%d %H:%M:%S')) END AS simulated_pickup_timestamp,
    CASE WHEN regexp_matches(t_simulated_dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN timezone('UTC', try_strptime(t_simulated_dropoff_datetime, '%Y-%m-%d %H:%M:%S')) END AS simulated_dropoff_datetime
  FROM texts
),
trips AS (
  SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, simulated_pickup_timestamp, simulated_dropoff_datetime,
    CAST(round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0) AS BIGINT)::DOUBLE AS duration_mins
  FROM checked
)
