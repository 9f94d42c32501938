-- Trips started and most trips in progress at once per hour with a start.
-- The number in progress only rises at a pickup, so each hour's peak is at its start or at a pickup.
WITH
{silver_rows},
ran AS (SELECT pickup_datetime AS s, dropoff_datetime AS e FROM silver WHERE dropoff_datetime > pickup_datetime),
hours AS (SELECT date_trunc('hour', s) AS h, count(*) AS started FROM ran GROUP BY 1),
instants AS (SELECT h, CAST(h AS TIMESTAMP) AS t FROM hours UNION SELECT date_trunc('hour', s), s FROM ran),
starts AS (SELECT t, count(*) AS n FROM (SELECT s AS t FROM ran) GROUP BY t),
ends AS (SELECT t, count(*) AS n FROM (SELECT e AS t FROM ran) GROUP BY t),
started AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM starts),
ended AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM ends),
busy AS (SELECT i.h, coalesce(s.n, 0) - coalesce(e.n, 0) AS n
         FROM instants i ASOF LEFT JOIN started s ON i.t >= s.t ASOF LEFT JOIN ended e ON i.t >= e.t)
SELECT CAST(hours.h AS TIMESTAMP) AS hour_start, any_value(started) AS started, CAST(max(n) AS BIGINT) AS peak
FROM hours JOIN busy ON hours.h = busy.h GROUP BY hours.h
