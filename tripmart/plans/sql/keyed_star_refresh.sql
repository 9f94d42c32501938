-- Every silver trip with its date parts and the names of its codes and zones.
WITH
{silver_rows},
named_zones AS (
  SELECT TRY_CAST(location_i AS INTEGER) AS id, arg_min_null(borough, feature_pos) AS borough, arg_min_null(zone, feature_pos) AS zone
  FROM zones GROUP BY 1)
SELECT pickup_datetime, CAST(pickup_datetime AS DATE) AS pickup_date, year(pickup_datetime) AS year,
       quarter(pickup_datetime) AS quarter, month(pickup_datetime) AS month, isodow(pickup_datetime) AS weekday,
       CASE vendor_id WHEN 1 THEN 'CMT' WHEN 2 THEN 'VTS' WHEN 4 THEN 'DDS' ELSE CAST(vendor_id AS VARCHAR) END AS vendor,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_label,
       CASE rate_code WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
         WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END AS rate_code_description,
       p.borough AS pickup_borough, p.zone AS pickup_zone, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       trip_distance, fare_amount, tip_amount, total_amount
FROM silver LEFT JOIN named_zones p ON p.id = pickup_location_id LEFT JOIN named_zones d ON d.id = dropoff_location_id
