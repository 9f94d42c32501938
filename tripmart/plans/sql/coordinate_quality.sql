-- Quality category counts of 2010 and 2014 pickup and drop-off points.
WITH
{zone_winner}
t AS (
  SELECT 2010 AS layout, pickup_longitude AS plon, pickup_latitude AS plat,
         dropoff_longitude AS dlon, dropoff_latitude AS dlat FROM trips_2010
  UNION ALL SELECT 2014, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude FROM trips_2014),
p AS (
  SELECT layout, 'pickup' AS role, plon AS lon, plat AS lat FROM t
  UNION ALL SELECT layout, 'dropoff', dlon, dlat FROM t)
SELECT layout, role,
  CASE WHEN lon IS NULL OR lat IS NULL THEN 'null'
       WHEN lon = 0 AND lat = 0 THEN 'zero'
       WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'out_of_range'
       WHEN w.location_id IS NULL THEN 'no_zone' ELSE 'zoned' END AS category,
  count(*) AS rows
FROM p LEFT JOIN zone_winner w ON w.px = p.lon AND w.py = p.lat
GROUP BY ALL
