-- Silver rows of the 2019 feed, appended by the stream.
WITH
{silver_rows}
SELECT * FROM silver_2019
