-- Trips and mean fare by pickup year, ISO weekday and hour.
WITH
{silver_rows}
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, avg(fare_amount) AS mean_fare
FROM silver WHERE pickup_datetime IS NOT NULL GROUP BY ALL
