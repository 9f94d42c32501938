-- Distinct silver rows with their number of copies.
WITH
{silver_rows}
SELECT *, count(*) AS copies FROM silver GROUP BY ALL
