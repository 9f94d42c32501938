-- Zone features typed: id, names, shape type, counts and bounding box.
WITH
{zone_edges}
v AS (
  SELECT feature_pos, unnest(flatten(flatten(polys))) AS pt FROM zone_feats),
bb AS (
  SELECT feature_pos, min(pt[1]) AS min_lon, max(pt[1]) AS max_lon, min(pt[2]) AS min_lat,
         max(pt[2]) AS max_lat, count(*) AS vertices FROM v GROUP BY 1)
SELECT z.feature_pos, TRY_CAST(z.location_i AS INTEGER) AS location_id, z.borough, z.zone,
       json_extract_string(z.geometry, '$.type') AS geometry_type,
       CAST(len(f.polys) AS INTEGER) AS parts, CAST(len(flatten(f.polys)) AS INTEGER) AS rings,
       CAST(bb.vertices AS INTEGER) AS vertices, bb.min_lon, bb.max_lon, bb.min_lat, bb.max_lat
FROM zones z LEFT JOIN zone_feats f USING (feature_pos) LEFT JOIN bb USING (feature_pos)
