-- uses: typed_trips
, vendors(vendor_id, vendor_name) AS (
  VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc')
), rates(rate_code_id, rate_type) AS (
  VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride')
), payments(payment_id, payment) AS (
  VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')
), enriched AS (
  SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance, t.store_and_fwd_flag, t.PULocationID, t.DOLocationID, t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.simulated_pickup_timestamp, t.simulated_dropoff_datetime, t.duration_mins, v.vendor_name, r.rate_type, p.payment
  FROM trips t
  LEFT JOIN vendors v ON t.VendorID = v.vendor_id
  LEFT JOIN rates r ON t.RatecodeID = r.rate_code_id
  LEFT JOIN payments p ON t.payment_type = p.payment_id
)
SELECT vendor_name, rate_type, payment_type, tpep_pickup_datetime, tpep_dropoff_datetime, duration_mins
FROM enriched
