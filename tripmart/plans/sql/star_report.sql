-- Trips, fares and tips by pickup year, vendor name and payment label.
WITH
{silver_rows}
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CASE vendor_id WHEN 1 THEN 'CMT' WHEN 2 THEN 'VTS' WHEN 4 THEN 'DDS'
         ELSE CAST(vendor_id AS VARCHAR) END AS vendor,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_label,
       count(*) AS trips, sum(fare_amount) AS fare_sum, sum(tip_amount) AS tip_sum
FROM silver GROUP BY ALL
