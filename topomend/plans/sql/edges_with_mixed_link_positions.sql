-- Edges linked both to ground-level and to other non-null vertical positions.
WITH l AS (
  SELECT DISTINCT segment_id, edge_id FROM road_links
  WHERE edge_id IN (SELECT id FROM road_edges)
),
j AS (
  SELECT l.edge_id, l.segment_id, s.vertical_position
  FROM l JOIN road_segments s ON s.id = l.segment_id
)
SELECT edge_id,
       list_sort(list_distinct(list(vertical_position) FILTER (WHERE vertical_position IS NOT NULL))) AS positions,
       CAST(count(DISTINCT segment_id) AS INTEGER) AS n_segments
FROM j
GROUP BY edge_id
HAVING bool_or(vertical_position = '0') AND bool_or(vertical_position IS NOT NULL AND vertical_position <> '0')
