-- Rows, ids and vertices per layer and parish trimmed of surrounding white space.
SELECT 'contours' AS layer, regexp_replace(parish, '^\s+|\s+$', '', 'g') AS parish, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS n_vertices
FROM contours GROUP BY 2
UNION ALL
SELECT 'road_segments' AS layer, regexp_replace(parish, '^\s+|\s+$', '', 'g') AS parish, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS n_vertices
FROM road_segments GROUP BY 2
UNION ALL
SELECT 'road_edges' AS layer, regexp_replace(parish, '^\s+|\s+$', '', 'g') AS parish, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS n_vertices
FROM road_edges GROUP BY 2
UNION ALL
SELECT 'breaklines' AS layer, regexp_replace(parish, '^\s+|\s+$', '', 'g') AS parish, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS n_vertices
FROM breaklines GROUP BY 2
UNION ALL
SELECT 'stream_axes' AS layer, regexp_replace(parish, '^\s+|\s+$', '', 'g') AS parish, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS n_vertices
FROM stream_axes GROUP BY 2
UNION ALL
SELECT 'water_areas' AS layer, regexp_replace(parish, '^\s+|\s+$', '', 'g') AS parish, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS n_vertices
FROM water_areas GROUP BY 2
UNION ALL
SELECT 'structures' AS layer, regexp_replace(parish, '^\s+|\s+$', '', 'g') AS parish, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS n_vertices
FROM structures GROUP BY 2
