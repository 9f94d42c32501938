-- Every silver trip with pickup and drop-off names from the location dimension.
WITH
{silver_rows}
SELECT s.pickup_datetime, s.pickup_location_id, p.borough AS pickup_borough, p.zone AS pickup_zone,
       s.dropoff_location_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone, s.fare_amount
FROM silver s
LEFT JOIN locations p ON p.location_id = s.pickup_location_id
LEFT JOIN locations d ON d.location_id = s.dropoff_location_id
