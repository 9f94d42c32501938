-- Zone of every 2010 and 2014 pickup and drop-off point by brute force.
WITH
{zone_winner}
trips AS (
  SELECT 2010 AS layout, source_file, pickup_datetime, pickup_longitude, pickup_latitude,
         dropoff_longitude, dropoff_latitude FROM trips_2010
  UNION ALL
  SELECT 2014, source_file, pickup_datetime, pickup_longitude, pickup_latitude,
         dropoff_longitude, dropoff_latitude FROM trips_2014)
SELECT t.layout, t.source_file, t.pickup_datetime, t.pickup_longitude, t.pickup_latitude,
       t.dropoff_longitude, t.dropoff_latitude,
       pw.location_id AS pickup_location_id, dw.location_id AS dropoff_location_id
FROM trips t
LEFT JOIN zone_winner pw ON pw.px = t.pickup_longitude AND pw.py = t.pickup_latitude
LEFT JOIN zone_winner dw ON dw.px = t.dropoff_longitude AND dw.py = t.dropoff_latitude
