-- Monthly revenue scaled up from the keyed 1% sample of silver trips (seed '0').
WITH
{silver_rows},
s AS (
  SELECT * FROM silver
  WHERE ('0x' || substr(md5('0|' || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
                             || '|' || coalesce(file_name, '')), 1, 8))::BIGINT < 0.01 * 4294967296)
SELECT strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS sampled_trips,
       coalesce(sum(total_amount), 0.0) / 0.01 AS revenue_estimate
FROM s GROUP BY 1
