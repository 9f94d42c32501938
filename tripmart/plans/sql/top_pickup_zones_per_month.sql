-- Ten busiest pickup zones of every month, ties broken by lower id.
WITH
{silver_rows},
c AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS month, pickup_location_id, count(*) AS trips
  FROM silver WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL),
r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, pickup_location_id) AS INTEGER) AS rank,
         pickup_location_id, trips FROM c)
SELECT * FROM r WHERE rank <= 10
