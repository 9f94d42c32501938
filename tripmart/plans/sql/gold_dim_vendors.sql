-- Vendor code and name of every silver row.
WITH
{silver_rows}
SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'CMT' WHEN 2 THEN 'VTS' WHEN 4 THEN 'DDS'
                  ELSE CAST(vendor_id AS VARCHAR) END AS vendor
FROM silver
