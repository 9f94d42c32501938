-- Silver rows of the three feeds, unsampled, with load time 2024-01-01.
{zone_winner}
silver_2010 AS (
  SELECT
    COALESCE(CASE t.vendor_id WHEN 'CMT' THEN 1 WHEN 'VTS' THEN 2 WHEN 'DDS' THEN 4 END,
             CASE WHEN regexp_full_match(trim(t.vendor_id), '[+-]?[0-9]+([.][0-9]*)?')
                  THEN TRY_CAST(regexp_extract(trim(t.vendor_id), '^[+-]?[0-9]+') AS INTEGER) END) AS vendor_id,
    t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, t.rate_code,
    pu.location_id AS pickup_location_id, dr.location_id AS dropoff_location_id,
    COALESCE(CASE lower(t.payment_type)
               WHEN 'credit' THEN 1 WHEN 'cre' THEN 1 WHEN 'crd' THEN 1 WHEN '1' THEN 1
               WHEN 'cash' THEN 2 WHEN 'csh' THEN 2 WHEN 'cas' THEN 2 WHEN '2' THEN 2
               WHEN 'no' THEN 3 WHEN 'no charge' THEN 3 WHEN 'noc' THEN 3 WHEN '3' THEN 3
               WHEN 'disput' THEN 4 WHEN 'dis' THEN 4 WHEN '4' THEN 4
               WHEN 'unknown' THEN 5 WHEN 'unk' THEN 5 WHEN '5' THEN 5
               WHEN 'voided trip' THEN 6 WHEN 'voi' THEN 6 WHEN 'voided' THEN 6 WHEN '6' THEN 6 END,
             CASE WHEN regexp_full_match(trim(t.payment_type), '[+-]?[0-9]+([.][0-9]*)?')
                  THEN TRY_CAST(regexp_extract(trim(t.payment_type), '^[+-]?[0-9]+') AS INTEGER) END) AS payment_type,
    CASE WHEN regexp_full_match(trim(CAST(t.fare_amount AS VARCHAR)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(CAST(t.fare_amount AS VARCHAR)) AS DOUBLE) END AS fare_amount,
    0.0::DOUBLE AS extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.surcharge, t.total_amount,
    t.source_file AS file_name, TIMESTAMP '2024-01-01 00:00:00' AS created_on
  FROM trips_2010 t
  LEFT JOIN zone_winner pu ON pu.px = t.pickup_longitude AND pu.py = t.pickup_latitude
  LEFT JOIN zone_winner dr ON dr.px = t.dropoff_longitude AND dr.py = t.dropoff_latitude
  WHERE t.total_amount > 0 AND t.trip_distance > 0),
silver_2014 AS (
  SELECT
    COALESCE(CASE t.vendor_id WHEN 'CMT' THEN 1 WHEN 'VTS' THEN 2 WHEN 'DDS' THEN 4 END,
             CASE WHEN regexp_full_match(trim(t.vendor_id), '[+-]?[0-9]+([.][0-9]*)?')
                  THEN TRY_CAST(regexp_extract(trim(t.vendor_id), '^[+-]?[0-9]+') AS INTEGER) END) AS vendor_id,
    t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, t.rate_code,
    pu.location_id AS pickup_location_id, dr.location_id AS dropoff_location_id,
    COALESCE(CASE lower(t.payment_type)
               WHEN 'credit' THEN 1 WHEN 'cre' THEN 1 WHEN 'crd' THEN 1 WHEN '1' THEN 1
               WHEN 'cash' THEN 2 WHEN 'csh' THEN 2 WHEN 'cas' THEN 2 WHEN '2' THEN 2
               WHEN 'no' THEN 3 WHEN 'no charge' THEN 3 WHEN 'noc' THEN 3 WHEN '3' THEN 3
               WHEN 'disput' THEN 4 WHEN 'dis' THEN 4 WHEN '4' THEN 4
               WHEN 'unknown' THEN 5 WHEN 'unk' THEN 5 WHEN '5' THEN 5
               WHEN 'voided trip' THEN 6 WHEN 'voi' THEN 6 WHEN 'voided' THEN 6 WHEN '6' THEN 6 END,
             CASE WHEN regexp_full_match(trim(t.payment_type), '[+-]?[0-9]+([.][0-9]*)?')
                  THEN TRY_CAST(regexp_extract(trim(t.payment_type), '^[+-]?[0-9]+') AS INTEGER) END) AS payment_type,
    t.fare_amount, 0.0::DOUBLE AS extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.surcharge,
    t.total_amount, t.source_file AS file_name, TIMESTAMP '2024-01-01 00:00:00' AS created_on
  FROM trips_2014 t
  LEFT JOIN zone_winner pu ON pu.px = t.pickup_longitude AND pu.py = t.pickup_latitude
  LEFT JOIN zone_winner dr ON dr.px = t.dropoff_longitude AND dr.py = t.dropoff_latitude
  WHERE t.total_amount > 0 AND t.trip_distance > 0),
silver_2019 AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID AS rate_code,
    PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    COALESCE(congestion_surcharge, 0.0) + COALESCE(improvement_surcharge, 0.0) AS surcharge,
    total_amount, source_file AS file_name, TIMESTAMP '2024-01-01 00:00:00' AS created_on
  FROM trips_2019),
silver AS (
  SELECT * FROM silver_2010 UNION ALL SELECT * FROM silver_2014 UNION ALL SELECT * FROM silver_2019),
locations AS (
  SELECT TRY_CAST(location_i AS INTEGER) AS location_id,
         arg_min_null(borough, feature_pos) AS borough, arg_min_null(zone, feature_pos) AS zone
  FROM zones GROUP BY 1)
