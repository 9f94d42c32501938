-- Daily trips per pickup borough and their trailing seven-day mean.
WITH
{silver_rows},
d AS (
  SELECT CAST(s.pickup_datetime AS DATE) AS pickup_date, l.borough, count(*) AS trips
  FROM silver s LEFT JOIN locations l ON l.location_id = s.pickup_location_id
  WHERE s.pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.pickup_date, a.borough, a.trips,
       (SELECT sum(b.trips) FROM d b WHERE b.borough IS NOT DISTINCT FROM a.borough
          AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date) / 7.0 AS trailing_7d_mean
FROM d a
