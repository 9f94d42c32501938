-- Mean and lower-median speed by pickup hour over plausible trips.
WITH
{silver_rows},
sp AS (
  SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour,
         trip_distance / ((epoch(dropoff_datetime) - epoch(pickup_datetime)) / 3600.0) AS speed
  FROM silver
  WHERE trip_distance > 0 AND trip_distance <= 100 AND pickup_datetime IS NOT NULL
    AND dropoff_datetime IS NOT NULL AND dropoff_datetime > pickup_datetime),
ranked AS (
  SELECT hour, speed, row_number() OVER (PARTITION BY hour ORDER BY speed) AS rn,
         count(*) OVER (PARTITION BY hour) AS n FROM sp)
SELECT hour, max(n) AS trips, avg(speed) AS mean_speed,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN speed END) AS median_speed
FROM ranked GROUP BY hour
