-- All silver rows.
WITH
{silver_rows}
SELECT * FROM silver
