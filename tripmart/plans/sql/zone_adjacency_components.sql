-- Connected components of zone features sharing a vertex, labelled by the
-- lowest feature_pos, by a recursive reachability closure.
WITH RECURSIVE
{zone_edges}
verts AS (
  SELECT DISTINCT feature_pos, pt[1] AS x, pt[2] AS y
  FROM (SELECT feature_pos, unnest(flatten(flatten(polys))) AS pt FROM zone_feats)),
links AS (
  SELECT DISTINCT a.feature_pos AS a, b.feature_pos AS b
  FROM verts a JOIN verts b ON a.x = b.x AND a.y = b.y AND a.feature_pos <> b.feature_pos),
reach(node, comp) AS (
  SELECT feature_pos, feature_pos FROM zone_feats
  UNION
  SELECT l.b, r.comp FROM reach r JOIN links l ON l.a = r.node)
SELECT f.feature_pos, f.location_id, min(r.comp) AS component
FROM zone_feats f JOIN reach r ON r.node = f.feature_pos
GROUP BY f.feature_pos, f.location_id
