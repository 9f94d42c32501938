-- Pickup zones ranked within their borough by trips, ties sharing a rank.
WITH
{silver_rows},
c AS (
  SELECT l.borough, s.pickup_location_id, count(*) AS trips
  FROM silver s JOIN locations l ON l.location_id = s.pickup_location_id
  WHERE l.borough IS NOT NULL GROUP BY ALL)
SELECT borough, pickup_location_id, trips,
       CAST(rank() OVER (PARTITION BY borough ORDER BY trips DESC) AS INTEGER) AS rank
FROM c
