-- Per landing file: rows, rule failures, repeated rows and rows outside its month.
WITH t AS (
  SELECT 2010 AS layout, source_file, pickup_datetime AS ts, total_amount, trip_distance FROM trips_2010
  UNION ALL SELECT 2014, source_file, pickup_datetime, total_amount, trip_distance FROM trips_2014
  UNION ALL SELECT 2019, source_file, tpep_pickup_datetime, total_amount, trip_distance FROM trips_2019),
d AS (
  SELECT source_file, count(*) AS n_distinct FROM (
    SELECT DISTINCT * FROM trips_2010 UNION ALL SELECT DISTINCT * FROM trips_2014
    UNION ALL SELECT DISTINCT * FROM trips_2019) GROUP BY 1),
m AS (
  SELECT *, make_timestamp(CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4})-([0-9]{2})', 1) AS BIGINT),
                           CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4})-([0-9]{2})', 2) AS BIGINT),
                           1, 0, 0, 0) AS start FROM t)
SELECT source_file, layout, count(*) AS rows,
       count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) AS bad_total,
       count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance <= 0) AS bad_distance,
       count(*) - any_value(d.n_distinct) AS repeated,
       count(*) FILTER (WHERE ts IS NULL OR ts < start OR ts >= start + INTERVAL 1 MONTH) AS off_month
FROM m JOIN d USING (source_file)
GROUP BY source_file, layout
