-- Rows whose pickup month differs from the month of their file's folder.
WITH t AS (
  SELECT 2010 AS layout, source_file, pickup_datetime AS ts FROM trips_2010
  UNION ALL SELECT 2014, source_file, pickup_datetime FROM trips_2014
  UNION ALL SELECT 2019, source_file, tpep_pickup_datetime FROM trips_2019),
m AS (
  SELECT layout, regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) AS file_month,
         strftime(ts, '%Y-%m') AS pickup_month FROM t WHERE ts IS NOT NULL)
SELECT layout, file_month, pickup_month, count(*) AS rows FROM m
WHERE file_month IS DISTINCT FROM pickup_month GROUP BY ALL
