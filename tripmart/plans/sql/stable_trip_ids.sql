-- Fact rows numbered from 0 in the order of all sixteen fact columns.
WITH
{silver_rows}
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code,
       pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, file_name, created_on,
       row_number() OVER (ORDER BY vendor_id NULLS FIRST, pickup_datetime NULLS FIRST,
         dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
         rate_code NULLS FIRST, pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST,
         payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
         tip_amount NULLS FIRST, tolls_amount NULLS FIRST, file_name NULLS FIRST,
         created_on NULLS FIRST) - 1 AS trip_id
FROM silver
