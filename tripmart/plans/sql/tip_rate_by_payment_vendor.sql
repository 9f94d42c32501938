-- Tips over fares by vendor and payment code, for trips with a positive fare.
WITH
{silver_rows}
SELECT vendor_id, payment_type, count(*) AS trips, coalesce(sum(tip_amount), 0.0) AS tip_sum,
       sum(fare_amount) AS fare_sum, coalesce(sum(tip_amount), 0.0) / sum(fare_amount) AS tip_rate
FROM silver WHERE fare_amount > 0 GROUP BY ALL
