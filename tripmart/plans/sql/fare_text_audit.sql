-- 2010 fare texts that are not decimal numbers, with their length and rows.
SELECT fare_amount AS raw_value, CAST(length(fare_amount) AS INTEGER) AS length, count(*) AS rows
FROM trips_2010
WHERE fare_amount IS NULL
   OR NOT regexp_full_match(trim(fare_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY ALL
