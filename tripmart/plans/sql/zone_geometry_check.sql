-- Zone features with missing geometry, bad rings, shared ids or untidy names.
WITH
{zone_edges}
r AS (SELECT feature_pos, unnest(flatten(polys)) AS ring FROM zone_feats),
ringcheck AS (
  SELECT feature_pos, bool_or(ring[1] IS DISTINCT FROM ring[len(ring)]) AS unclosed,
         bool_or(len(ring) < 4) AS short FROM r GROUP BY 1),
ids AS (SELECT location_i, count(*) AS n FROM zones GROUP BY 1),
issues AS (
  SELECT z.feature_pos, z.location_i, 'null_geometry' AS issue FROM zones z WHERE z.geometry IS NULL
  UNION ALL SELECT z.feature_pos, z.location_i, 'unclosed_ring' FROM zones z JOIN ringcheck USING (feature_pos) WHERE unclosed
  UNION ALL SELECT z.feature_pos, z.location_i, 'short_ring' FROM zones z JOIN ringcheck USING (feature_pos) WHERE short
  UNION ALL SELECT z.feature_pos, z.location_i, 'shared_id' FROM zones z JOIN ids USING (location_i) WHERE n > 1
  UNION ALL SELECT feature_pos, location_i, 'untidy_name' FROM zones
    WHERE zone IS NULL OR zone LIKE ' %' OR zone LIKE '% ' OR zone LIKE '%  %')
SELECT * FROM issues
