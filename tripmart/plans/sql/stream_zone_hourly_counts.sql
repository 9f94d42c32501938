-- Hourly trips and fares per pickup zone of the 2019 feed.
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID, count(*) AS trips,
       sum(fare_amount) AS fare_sum
FROM trips_2019 WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
