-- One row per distinct non-NULL silver payment code with its label.
WITH
{silver_rows}
SELECT DISTINCT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_label
FROM silver WHERE payment_type IS NOT NULL
