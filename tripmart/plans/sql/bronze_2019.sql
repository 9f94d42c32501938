-- The 2019 feed as loaded into bronze, VendorID renamed vendor_id.
SELECT VendorID AS vendor_id, * EXCLUDE (VendorID, source_file), source_file AS file_name,
       TIMESTAMP '2024-01-01 00:00:00' AS created_on
FROM trips_2019
