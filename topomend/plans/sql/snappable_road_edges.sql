-- Edges the edge snap job moves: no link, a link to a missing segment, or a
-- linked segment row at ground level or with a null position.
WITH e AS (SELECT DISTINCT id FROM road_edges),
l AS (SELECT DISTINCT segment_id, edge_id FROM road_links),
s AS (
  SELECT id, max(CASE WHEN vertical_position IS NULL OR vertical_position = '0' THEN 1 ELSE 0 END) AS ground
  FROM road_segments GROUP BY id
),
pl AS (
  SELECT l.edge_id,
         max(CASE WHEN s.id IS NULL THEN 1 ELSE 0 END) AS missing,
         max(coalesce(s.ground, 0)) AS ground
  FROM l LEFT JOIN s ON l.segment_id = s.id
  GROUP BY l.edge_id
)
SELECT e.id,
       CASE WHEN pl.edge_id IS NULL THEN 'no_link'
            WHEN pl.missing = 1 THEN 'missing_segment'
            ELSE 'ground' END AS reason
FROM e LEFT JOIN pl ON e.id = pl.edge_id
WHERE pl.edge_id IS NULL OR pl.missing = 1 OR pl.ground = 1
