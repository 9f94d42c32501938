-- PageRank of the zone flow graph by 200 power iterations (a recursive CTE).
WITH RECURSIVE
{silver_rows},
nodes AS (
  SELECT pickup_location_id AS node FROM silver WHERE pickup_location_id IS NOT NULL
  UNION SELECT dropoff_location_id FROM silver WHERE dropoff_location_id IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n FROM nodes),
w AS (
  SELECT pickup_location_id AS s, dropoff_location_id AS d, count(*)::DOUBLE AS w FROM silver
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL),
adj AS (
  SELECT nodes.node, coalesce(list({'d': w.d, 'p': w.w / o.out}) FILTER (WHERE w.d IS NOT NULL), []) AS links
  FROM nodes LEFT JOIN w ON w.s = nodes.node
  LEFT JOIN (SELECT s, sum(w) AS out FROM w GROUP BY s) o ON o.s = nodes.node
  GROUP BY nodes.node),
pr(it, node, rank) AS (
  SELECT 0, node, 1.0 / (SELECT n FROM n) FROM nodes
  UNION ALL
  SELECT it, target, 0.15 / (SELECT n FROM n) + 0.85 * (sum(c) + max(dang) / (SELECT n FROM n))
  FROM (
    SELECT pr.it + 1 AS it, m.msg.t AS target, m.msg.c AS c,
           sum(CASE WHEN len(a.links) = 0 THEN pr.rank ELSE 0.0 END) OVER () AS dang
    FROM pr JOIN adj a ON a.node = pr.node,
         LATERAL (SELECT unnest(list_transform(a.links, lambda l: {'t': l.d, 'c': pr.rank * l.p})
                                || [{'t': pr.node, 'c': 0.0}]) AS msg) m
    WHERE pr.it < 200)
  GROUP BY it, target)
SELECT node AS location_id, rank FROM pr WHERE it = 200
