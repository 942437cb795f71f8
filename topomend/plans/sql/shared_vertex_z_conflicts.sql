-- Places that at least two features of six layers share, but not at one Z.
WITH g AS (SELECT 'contours' AS layer, id, geom FROM contours UNION ALL SELECT 'road_segments', id, geom FROM road_segments
           UNION ALL SELECT 'road_edges', id, geom FROM road_edges UNION ALL SELECT 'breaklines', id, geom FROM breaklines
           UNION ALL SELECT 'stream_axes', id, geom FROM stream_axes UNION ALL SELECT 'water_areas', id, geom FROM water_areas),
v AS (SELECT layer, id, unnest(flatten(flatten(geom.parts))) AS v FROM g WHERE geom IS NOT NULL AND geom.srid = 5016)
SELECT v.x AS x, v.y AS y, CAST(count(DISTINCT (layer, id)) AS INTEGER) AS n_features, min(v.z) AS min_z, max(v.z) AS max_z,
       list_sort(list(DISTINCT layer)) AS layers
FROM v WHERE v.z IS NOT NULL
GROUP BY v.x, v.y HAVING count(DISTINCT (layer, id)) > 1 AND min(v.z) < max(v.z)
