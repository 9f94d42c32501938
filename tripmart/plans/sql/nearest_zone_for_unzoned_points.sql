-- Nearest zone of every 2010 and 2014 trip end outside all zones, by the distance to every edge.
WITH
{zone_winner}
ends AS (
  SELECT 2010 AS layout, source_file, pickup_datetime, 'pickup' AS trip_end, pickup_longitude AS px, pickup_latitude AS py FROM trips_2010
  UNION ALL SELECT 2010, source_file, pickup_datetime, 'dropoff', dropoff_longitude, dropoff_latitude FROM trips_2010
  UNION ALL SELECT 2014, source_file, pickup_datetime, 'pickup', pickup_longitude, pickup_latitude FROM trips_2014
  UNION ALL SELECT 2014, source_file, pickup_datetime, 'dropoff', dropoff_longitude, dropoff_latitude FROM trips_2014),
outside AS (
  SELECT e.* FROM ends e ANTI JOIN zone_winner w USING (px, py) WHERE px IS NOT NULL AND py IS NOT NULL),
along AS (
  SELECT p.px, p.py, e.*, CASE WHEN x1 = x2 AND y1 = y2 THEN 0 ELSE greatest(0, least(1,
           ((p.px - x1) * (x2 - x1) + (p.py - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2))) END AS t
  FROM (SELECT DISTINCT px, py FROM outside) p CROSS JOIN zone_edges e),
per_zone AS (
  SELECT px, py, feature_pos, location_id,
         min(sqrt((px - x1 - t * (x2 - x1)) ** 2 + (py - y1 - t * (y2 - y1)) ** 2)) AS distance
  FROM along GROUP BY ALL),
nearest AS (
  SELECT px, py, arg_min(location_id, feature_pos) AS nearest_location_id, min(least) AS distance
  FROM (SELECT *, min(distance) OVER (PARTITION BY px, py) AS least FROM per_zone)
  WHERE distance <= least + 1e-9 GROUP BY ALL)
SELECT layout, source_file, pickup_datetime, trip_end, px AS longitude, py AS latitude, nearest_location_id, distance
FROM outside JOIN nearest USING (px, py)
