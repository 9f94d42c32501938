-- Trips whose fare per mile lies more than 1.5 quartile distances outside their rate code's quartiles.
WITH
{silver_rows},
rated AS (
  SELECT file_name, rate_code, pickup_datetime, trip_distance, fare_amount, fare_amount / trip_distance AS fare_per_mile
  FROM silver WHERE fare_amount IS NOT NULL AND trip_distance > 0),
ranked AS (
  SELECT rate_code, fare_per_mile, row_number() OVER (PARTITION BY rate_code ORDER BY fare_per_mile) AS rn,
         count(*) OVER (PARTITION BY rate_code) AS n FROM rated),
quartiles AS (
  SELECT rate_code, max(fare_per_mile) FILTER (rn = CAST(ceil(n / 4.0) AS BIGINT)) AS q1,
         max(fare_per_mile) FILTER (rn = CAST(ceil(3 * n / 4.0) AS BIGINT)) AS q3
  FROM ranked GROUP BY rate_code),
fences AS (SELECT rate_code, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles)
SELECT rated.*, lower_fence, upper_fence
FROM rated JOIN fences ON rated.rate_code IS NOT DISTINCT FROM fences.rate_code
WHERE fare_per_mile < lower_fence OR fare_per_mile > upper_fence
