-- Trips, revenue and mean distance by pickup month and zone.
WITH
{silver_rows}
SELECT strftime(pickup_datetime, '%Y-%m') AS month, pickup_location_id, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS mean_distance
FROM silver GROUP BY ALL
