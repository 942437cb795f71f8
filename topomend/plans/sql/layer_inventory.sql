-- Rows, distinct first-column values, null geometries and vertices of every table.
SELECT 'contours' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(CASE WHEN geom IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS BIGINT) AS n_vertices
FROM contours
UNION ALL
SELECT 'road_segments' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(CASE WHEN geom IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS BIGINT) AS n_vertices
FROM road_segments
UNION ALL
SELECT 'road_edges' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(CASE WHEN geom IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS BIGINT) AS n_vertices
FROM road_edges
UNION ALL
SELECT 'road_links' AS table_name, count(*) AS n_rows, count(DISTINCT segment_id) AS n_ids,
       CAST(0 AS BIGINT) AS n_null_geom, CAST(0 AS BIGINT) AS n_vertices
FROM road_links
UNION ALL
SELECT 'breaklines' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(CASE WHEN geom IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS BIGINT) AS n_vertices
FROM breaklines
UNION ALL
SELECT 'stream_axes' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(CASE WHEN geom IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS BIGINT) AS n_vertices
FROM stream_axes
UNION ALL
SELECT 'water_areas' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(CASE WHEN geom IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS BIGINT) AS n_vertices
FROM water_areas
UNION ALL
SELECT 'structures' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       CAST(sum(CASE WHEN geom IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(sum(coalesce(len(flatten(flatten(geom.parts))), 0)) AS BIGINT) AS n_vertices
FROM structures
UNION ALL
SELECT 'connectors' AS table_name, count(*) AS n_rows, count(DISTINCT gid) AS n_ids,
       CAST(sum(CASE WHEN geojson IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_geom, CAST(0 AS BIGINT) AS n_vertices
FROM connectors
