-- Monthly JFK and Newark rate trips with mean fare and distance.
WITH
{silver_rows}
SELECT strftime(pickup_datetime, '%Y-%m') AS month, rate_code, count(*) AS trips,
       avg(fare_amount) AS mean_fare, avg(trip_distance) AS mean_distance
FROM silver WHERE rate_code IN (2, 3) GROUP BY ALL
