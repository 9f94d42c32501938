-- 2010 and 2014 rows failing silver's amount and distance rule, with the reason.
WITH t AS (
  SELECT 2010 AS layout, source_file, pickup_datetime, trip_distance, total_amount FROM trips_2010
  UNION ALL SELECT 2014, source_file, pickup_datetime, trip_distance, total_amount FROM trips_2014)
SELECT layout, source_file, pickup_datetime, trip_distance, total_amount,
       CASE WHEN total_amount IS NULL OR total_amount <= 0 THEN 'total' ELSE 'distance' END AS reason
FROM t WHERE NOT coalesce(total_amount > 0 AND trip_distance > 0, false)
