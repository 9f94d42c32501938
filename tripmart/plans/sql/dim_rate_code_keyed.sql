-- One row per distinct non-NULL silver rate code with its description.
WITH
{silver_rows}
SELECT DISTINCT rate_code, CASE rate_code WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
         WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END
       AS rate_code_description
FROM silver WHERE rate_code IS NOT NULL
