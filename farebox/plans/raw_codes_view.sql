-- uses: typed_trips
SELECT VendorID, RatecodeID, payment_type, tpep_dropoff_datetime, tpep_pickup_datetime FROM trips
