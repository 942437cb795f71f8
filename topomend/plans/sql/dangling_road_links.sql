-- Link pairs whose segment, edge or both do not exist, with their row counts.
WITH p AS (SELECT segment_id, edge_id, count(*) AS n_rows FROM road_links GROUP BY segment_id, edge_id),
f AS (
  SELECT p.*,
         EXISTS (SELECT 1 FROM road_segments s WHERE s.id = p.segment_id) AS has_seg,
         EXISTS (SELECT 1 FROM road_edges e WHERE e.id = p.edge_id) AS has_edge
  FROM p
)
SELECT segment_id, edge_id,
       CASE WHEN NOT has_seg AND NOT has_edge THEN 'both' WHEN NOT has_seg THEN 'segment' ELSE 'edge' END AS missing,
       n_rows
FROM f
WHERE NOT has_seg OR NOT has_edge
