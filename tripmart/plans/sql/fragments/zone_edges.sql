-- Edges of every zone feature with a geometry, one row per ring edge, each
-- ring closed back to its first vertex.  Shared by the zone queries below.
zone_feats AS (
  SELECT feature_pos, TRY_CAST(location_i AS INTEGER) AS location_id,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
         END AS polys
  FROM zones WHERE geometry IS NOT NULL),
zone_rings AS (
  SELECT feature_pos, location_id, unnest(flatten(polys)) AS ring FROM zone_feats),
zone_edges AS (
  SELECT feature_pos, location_id,
         ring[i][1] AS x1, ring[i][2] AS y1,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][1] AS x2,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END][2] AS y2
  FROM zone_rings, LATERAL (SELECT unnest(range(1, len(ring) + 1)) AS i)),
