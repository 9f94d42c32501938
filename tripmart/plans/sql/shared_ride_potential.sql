-- Trips per pickup zone and drop-off borough, and pairs within five minutes, from the gaps between single trips.
WITH
{silver_rows},
places AS (SELECT TRY_CAST(location_i AS INTEGER) AS id, arg_min_null(borough, feature_pos) AS borough FROM zones GROUP BY 1),
rides AS (SELECT pickup_location_id AS zone, borough, pickup_datetime AS t
          FROM (SELECT DISTINCT * FROM silver) JOIN places ON dropoff_location_id = id
          WHERE borough IS NOT NULL AND pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL),
gaps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY zone, borough ORDER BY t) > INTERVAL 5 MINUTE, true) AS apart FROM rides),
chains AS (SELECT *, sum(apart::INT) OVER (PARTITION BY zone, borough ORDER BY t ROWS UNBOUNDED PRECEDING) AS chain FROM gaps),
sizes AS (SELECT zone, borough, count(*) AS n FROM chains GROUP BY zone, borough, chain)
SELECT zone AS pickup_location_id, borough AS dropoff_borough, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM sizes GROUP BY ALL
