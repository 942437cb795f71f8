-- Layer rows whose geometry a topology job cannot use, one row per distinct (table, id, problem).
WITH r AS (
  SELECT 'contours' AS table_name, id,
         CASE WHEN geom IS NULL THEN ['null_geometry'] ELSE list_filter([
           CASE WHEN geom.srid IS NULL OR geom.srid <> 5016 THEN 'wrong_srid' END,
           CASE WHEN geom.kind IS NULL OR geom.kind NOT IN ('line') THEN 'wrong_kind' END,
           CASE WHEN len(list_filter(flatten(flatten(geom.parts)), lambda v: v.z IS NULL)) > 0 THEN 'missing_z' END,
           CASE WHEN (geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 2)) > 0)
                  OR (geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 4)) > 0)
                THEN 'too_few_vertices' END,
           CASE WHEN geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND len(list_filter(r, lambda v: v.x <> r[1].x OR v.y <> r[1].y)) = 0)) > 0 THEN 'zero_length' END,
           CASE WHEN geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0 THEN 'unclosed_ring' END
         ], lambda p: p IS NOT NULL) END AS problems
  FROM contours
  UNION ALL
  SELECT 'road_segments' AS table_name, id,
         CASE WHEN geom IS NULL THEN ['null_geometry'] ELSE list_filter([
           CASE WHEN geom.srid IS NULL OR geom.srid <> 5016 THEN 'wrong_srid' END,
           CASE WHEN geom.kind IS NULL OR geom.kind NOT IN ('line') THEN 'wrong_kind' END,
           CASE WHEN len(list_filter(flatten(flatten(geom.parts)), lambda v: v.z IS NULL)) > 0 THEN 'missing_z' END,
           CASE WHEN (geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 2)) > 0)
                  OR (geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 4)) > 0)
                THEN 'too_few_vertices' END,
           CASE WHEN geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND len(list_filter(r, lambda v: v.x <> r[1].x OR v.y <> r[1].y)) = 0)) > 0 THEN 'zero_length' END,
           CASE WHEN geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0 THEN 'unclosed_ring' END
         ], lambda p: p IS NOT NULL) END AS problems
  FROM road_segments
  UNION ALL
  SELECT 'road_edges' AS table_name, id,
         CASE WHEN geom IS NULL THEN ['null_geometry'] ELSE list_filter([
           CASE WHEN geom.srid IS NULL OR geom.srid <> 5016 THEN 'wrong_srid' END,
           CASE WHEN geom.kind IS NULL OR geom.kind NOT IN ('line') THEN 'wrong_kind' END,
           CASE WHEN len(list_filter(flatten(flatten(geom.parts)), lambda v: v.z IS NULL)) > 0 THEN 'missing_z' END,
           CASE WHEN (geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 2)) > 0)
                  OR (geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 4)) > 0)
                THEN 'too_few_vertices' END,
           CASE WHEN geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND len(list_filter(r, lambda v: v.x <> r[1].x OR v.y <> r[1].y)) = 0)) > 0 THEN 'zero_length' END,
           CASE WHEN geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0 THEN 'unclosed_ring' END
         ], lambda p: p IS NOT NULL) END AS problems
  FROM road_edges
  UNION ALL
  SELECT 'breaklines' AS table_name, id,
         CASE WHEN geom IS NULL THEN ['null_geometry'] ELSE list_filter([
           CASE WHEN geom.srid IS NULL OR geom.srid <> 5016 THEN 'wrong_srid' END,
           CASE WHEN geom.kind IS NULL OR geom.kind NOT IN ('line') THEN 'wrong_kind' END,
           CASE WHEN len(list_filter(flatten(flatten(geom.parts)), lambda v: v.z IS NULL)) > 0 THEN 'missing_z' END,
           CASE WHEN (geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 2)) > 0)
                  OR (geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 4)) > 0)
                THEN 'too_few_vertices' END,
           CASE WHEN geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND len(list_filter(r, lambda v: v.x <> r[1].x OR v.y <> r[1].y)) = 0)) > 0 THEN 'zero_length' END,
           CASE WHEN geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0 THEN 'unclosed_ring' END
         ], lambda p: p IS NOT NULL) END AS problems
  FROM breaklines
  UNION ALL
  SELECT 'stream_axes' AS table_name, id,
         CASE WHEN geom IS NULL THEN ['null_geometry'] ELSE list_filter([
           CASE WHEN geom.srid IS NULL OR geom.srid <> 5016 THEN 'wrong_srid' END,
           CASE WHEN geom.kind IS NULL OR geom.kind NOT IN ('line') THEN 'wrong_kind' END,
           CASE WHEN len(list_filter(flatten(flatten(geom.parts)), lambda v: v.z IS NULL)) > 0 THEN 'missing_z' END,
           CASE WHEN (geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 2)) > 0)
                  OR (geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 4)) > 0)
                THEN 'too_few_vertices' END,
           CASE WHEN geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND len(list_filter(r, lambda v: v.x <> r[1].x OR v.y <> r[1].y)) = 0)) > 0 THEN 'zero_length' END,
           CASE WHEN geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0 THEN 'unclosed_ring' END
         ], lambda p: p IS NOT NULL) END AS problems
  FROM stream_axes
  UNION ALL
  SELECT 'water_areas' AS table_name, id,
         CASE WHEN geom IS NULL THEN ['null_geometry'] ELSE list_filter([
           CASE WHEN geom.srid IS NULL OR geom.srid <> 5016 THEN 'wrong_srid' END,
           CASE WHEN geom.kind IS NULL OR geom.kind NOT IN ('polygon') THEN 'wrong_kind' END,
           CASE WHEN len(list_filter(flatten(flatten(geom.parts)), lambda v: v.z IS NULL)) > 0 THEN 'missing_z' END,
           CASE WHEN (geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 2)) > 0)
                  OR (geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 4)) > 0)
                THEN 'too_few_vertices' END,
           CASE WHEN geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND len(list_filter(r, lambda v: v.x <> r[1].x OR v.y <> r[1].y)) = 0)) > 0 THEN 'zero_length' END,
           CASE WHEN geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0 THEN 'unclosed_ring' END
         ], lambda p: p IS NOT NULL) END AS problems
  FROM water_areas
  UNION ALL
  SELECT 'structures' AS table_name, id,
         CASE WHEN geom IS NULL THEN ['null_geometry'] ELSE list_filter([
           CASE WHEN geom.srid IS NULL OR geom.srid <> 5016 THEN 'wrong_srid' END,
           CASE WHEN geom.kind IS NULL OR geom.kind NOT IN ('point', 'line', 'polygon') THEN 'wrong_kind' END,
           CASE WHEN len(list_filter(flatten(flatten(geom.parts)), lambda v: v.z IS NULL)) > 0 THEN 'missing_z' END,
           CASE WHEN (geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 2)) > 0)
                  OR (geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) < 4)) > 0)
                THEN 'too_few_vertices' END,
           CASE WHEN geom.kind = 'line' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND len(list_filter(r, lambda v: v.x <> r[1].x OR v.y <> r[1].y)) = 0)) > 0 THEN 'zero_length' END,
           CASE WHEN geom.kind = 'polygon' AND len(list_filter(flatten(geom.parts), lambda r: len(r) > 0
                  AND (r[1].x <> r[len(r)].x OR r[1].y <> r[len(r)].y))) > 0 THEN 'unclosed_ring' END
         ], lambda p: p IS NOT NULL) END AS problems
  FROM structures
)
SELECT DISTINCT table_name, id, unnest(problems) AS problem FROM r
