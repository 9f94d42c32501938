-- Silver rows of the 2019 feed.
WITH
{silver_rows}
SELECT * FROM silver_2019
