-- Trips, mean fare and tip, and card share by layout year and file month.
WITH
{silver_rows}
SELECT CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS layout,
       CAST(regexp_extract(file_name, 'yellow_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS file_month,
       count(*) AS trips, avg(fare_amount) AS mean_fare, avg(tip_amount) AS mean_tip,
       CASE WHEN count(payment_type) > 0
            THEN count(*) FILTER (WHERE payment_type = 1) / count(payment_type) END AS credit_share
FROM silver GROUP BY ALL
