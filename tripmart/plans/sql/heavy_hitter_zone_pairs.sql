-- Zone pairs carrying at least 0.2% of the trips that have both zone ids, with exact counts.
WITH
{silver_rows},
p AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM silver
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL)
SELECT pickup_location_id, dropoff_location_id, trips AS trips_estimate
FROM p WHERE trips >= 0.002 * (SELECT sum(trips) FROM p)
