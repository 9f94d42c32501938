-- Trips, fares and mean minutes per pickup and drop-off zone pair.
WITH
{silver_rows}
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(fare_amount) AS fare_sum,
       avg(epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0 AS mean_minutes
FROM silver GROUP BY ALL
