-- Every zone feature containing each distinct 2010 or 2014 pickup point.
WITH
{zone_edges}
pts AS (
  SELECT pickup_longitude AS px, pickup_latitude AS py FROM trips_2010
  UNION SELECT pickup_longitude, pickup_latitude FROM trips_2014),
hits AS (
  SELECT p.px, p.py, e.feature_pos, e.location_id,
    sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py))
             AND ((((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1)) > 0) = (e.y2 > e.y1))
        THEN 1 ELSE 0 END) AS n,
    bool_or(((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1)) = 0
            AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge
  FROM pts p JOIN zone_edges e ON least(e.y1, e.y2) <= p.py AND greatest(e.y1, e.y2) >= p.py
  WHERE p.px IS NOT NULL AND p.py IS NOT NULL
  GROUP BY ALL)
SELECT h.px AS longitude, h.py AS latitude, h.feature_pos, h.location_id, z.borough, z.zone
FROM hits h JOIN zones z USING (feature_pos)
WHERE h.n % 2 = 1 AND NOT h.on_edge
