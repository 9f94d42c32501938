-- Rows whose total differs from the sum of their charges by more than half a cent.
WITH t AS (
  SELECT 2010 AS layout, source_file, pickup_datetime, total_amount,
    CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(fare_amount) AS DOUBLE) END AS fare,
    surcharge AS c1, mta_tax AS c2, tip_amount AS c3, tolls_amount AS c4,
    NULL::DOUBLE AS c5, NULL::DOUBLE AS c6
  FROM trips_2010
  UNION ALL
  SELECT 2014, source_file, pickup_datetime, total_amount, coalesce(fare_amount, 0.0),
    surcharge, mta_tax, tip_amount, tolls_amount, NULL, NULL
  FROM trips_2014
  UNION ALL
  SELECT 2019, source_file, tpep_pickup_datetime, total_amount, coalesce(fare_amount, 0.0),
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge
  FROM trips_2019),
s AS (
  SELECT *, CASE WHEN layout = 2019
      THEN fare + coalesce(c1, 0.0) + coalesce(c2, 0.0) + coalesce(c3, 0.0) + coalesce(c4, 0.0)
           + coalesce(c5, 0.0) + coalesce(c6, 0.0)
      ELSE fare + coalesce(c1, 0.0) + coalesce(c2, 0.0) + coalesce(c3, 0.0) + coalesce(c4, 0.0) END
    AS component_sum
  FROM t)
SELECT layout, source_file, pickup_datetime, total_amount, component_sum,
       total_amount - component_sum AS difference
FROM s WHERE total_amount IS NOT NULL AND fare IS NOT NULL AND abs(total_amount - component_sum) > 0.005
