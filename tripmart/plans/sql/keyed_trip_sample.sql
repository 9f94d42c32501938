-- Silver rows whose MD5 bucket of seed, pickup time and file name is below 10%.
WITH
{silver_rows}
SELECT * FROM silver
WHERE ('0x' || substr(md5('0|' || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
                           || '|' || coalesce(file_name, '')), 1, 8))::BIGINT < 0.1 * 4294967296
