-- Trips and revenue per pickup date and pickup borough.
WITH
{silver_rows}
SELECT CAST(s.pickup_datetime AS DATE) AS pickup_date, l.borough, count(*) AS trips,
       sum(s.total_amount) AS revenue
FROM silver s LEFT JOIN locations l ON l.location_id = s.pickup_location_id
GROUP BY ALL
