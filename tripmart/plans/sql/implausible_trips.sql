-- Silver rows with impossible or extreme times or distances, first reason only.
WITH
{silver_rows},
r AS (
  SELECT file_name, pickup_datetime, dropoff_datetime, trip_distance,
    make_timestamp(CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{4})-([0-9]{2})', 1) AS BIGINT),
                   CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{4})-([0-9]{2})', 2) AS BIGINT),
                   1, 0, 0, 0) AS start
  FROM silver)
SELECT file_name, pickup_datetime, dropoff_datetime, trip_distance,
  CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
       WHEN dropoff_datetime < pickup_datetime THEN 'negative_duration'
       WHEN dropoff_datetime = pickup_datetime THEN 'zero_duration'
       WHEN epoch(dropoff_datetime) - epoch(pickup_datetime) > 6 * 3600 THEN 'long_duration'
       WHEN trip_distance > 200 THEN 'huge_distance'
       WHEN pickup_datetime < start - INTERVAL 31 DAY
         OR pickup_datetime > start + INTERVAL 1 MONTH + INTERVAL 31 DAY THEN 'far_date' END AS reason
FROM r WHERE reason IS NOT NULL
