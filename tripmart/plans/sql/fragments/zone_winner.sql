-- First containing zone (lowest feature_pos) of every distinct 2010 and 2014
-- pickup or drop-off point, by brute force over all zone edges.
{zone_edges}
zone_pts AS (
  SELECT pickup_longitude AS px, pickup_latitude AS py FROM trips_2010
  UNION SELECT dropoff_longitude, dropoff_latitude FROM trips_2010
  UNION SELECT pickup_longitude, pickup_latitude FROM trips_2014
  UNION SELECT dropoff_longitude, dropoff_latitude FROM trips_2014),
zone_hits AS (
  SELECT px, py, feature_pos, location_id FROM (
    SELECT p.px, p.py, e.feature_pos, e.location_id,
      sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py))
               AND ((((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1)) > 0) = (e.y2 > e.y1))
          THEN 1 ELSE 0 END) AS n,
      bool_or(((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1)) = 0
              AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge
    FROM zone_pts p JOIN zone_edges e
      ON least(e.y1, e.y2) <= p.py AND greatest(e.y1, e.y2) >= p.py
    WHERE p.px IS NOT NULL AND p.py IS NOT NULL
    GROUP BY ALL)
  WHERE n % 2 = 1 AND NOT on_edge),
zone_winner AS (
  SELECT px, py, arg_min(location_id, feature_pos) AS location_id FROM zone_hits GROUP BY ALL),
