-- One row per distinct non-NULL silver vendor code with its name.
WITH
{silver_rows}
SELECT DISTINCT vendor_id, CASE vendor_id WHEN 1 THEN 'CMT' WHEN 2 THEN 'VTS' WHEN 4 THEN 'DDS'
                  ELSE CAST(vendor_id AS VARCHAR) END AS vendor
FROM silver WHERE vendor_id IS NOT NULL
