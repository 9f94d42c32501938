-- Trips whose pickup lies in several zone features, by first and other zone id.
WITH
{zone_winner}
firsts AS (
  SELECT px, py, min(feature_pos) AS first_pos FROM zone_hits GROUP BY ALL HAVING count(*) >= 2),
t AS (
  SELECT pickup_longitude AS px, pickup_latitude AS py FROM trips_2010
  UNION ALL SELECT pickup_longitude, pickup_latitude FROM trips_2014)
SELECT f1.location_id AS first_location_id, h.location_id AS other_location_id, count(*) AS trips
FROM t JOIN firsts f USING (px, py)
JOIN zone_hits f1 ON f1.px = f.px AND f1.py = f.py AND f1.feature_pos = f.first_pos
JOIN zone_hits h ON h.px = f.px AND h.py = f.py AND h.feature_pos <> f.first_pos
GROUP BY ALL
