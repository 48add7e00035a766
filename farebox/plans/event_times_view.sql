-- uses: typed_trips
SELECT simulated_pickup_timestamp, simulated_dropoff_datetime, duration_mins FROM trips
