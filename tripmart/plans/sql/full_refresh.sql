-- Row counts of every table a full refresh writes.
WITH
{silver_rows}
SELECT 'bronze_2010' AS table_name, (SELECT count(*) FROM trips_2010) AS rows
UNION ALL SELECT 'bronze_2014', (SELECT count(*) FROM trips_2014)
UNION ALL SELECT 'bronze_2019', (SELECT count(*) FROM trips_2019)
UNION ALL SELECT t, (SELECT count(*) FROM silver)
FROM (VALUES ('silver'), ('dim_time'), ('dim_payment_type'), ('dim_vendors'), ('dim_rate_code'),
             ('fact_trips')) v(t)
