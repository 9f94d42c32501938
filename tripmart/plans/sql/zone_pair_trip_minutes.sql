-- Trips, mean and lower-median minutes per pickup and drop-off zone pair, both zones known.
WITH
{silver_rows},
timed AS (
  SELECT pickup_location_id, dropoff_location_id,
         (epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0 AS minutes
  FROM silver
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND dropoff_datetime > pickup_datetime),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY minutes) AS rn,
         count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS n
  FROM timed)
SELECT pickup_location_id, dropoff_location_id, max(n) AS trips, avg(minutes) AS mean_minutes,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN minutes END) AS median_minutes
FROM ranked GROUP BY pickup_location_id, dropoff_location_id
