-- One row per zone id with the names of its lowest-positioned feature.
SELECT TRY_CAST(location_i AS INTEGER) AS location_id,
       arg_min_null(borough, feature_pos) AS borough, arg_min_null(zone, feature_pos) AS zone
FROM zones GROUP BY 1
