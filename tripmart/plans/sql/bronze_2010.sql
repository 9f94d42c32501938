-- The 2010 feed as loaded into bronze: raw columns, file name and load time.
SELECT * EXCLUDE (source_file), source_file AS file_name, TIMESTAMP '2024-01-01 00:00:00' AS created_on
FROM trips_2010
