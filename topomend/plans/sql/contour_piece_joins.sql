-- Contour pieces of both surveys that share an end vertex, but whose first vertices differ in Z.
WITH c AS (SELECT id, geom FROM contours UNION ALL SELECT id, geom FROM sheet_contours),
p AS (SELECT id, geom.parts[1][1][1].z AS elevation, unnest(geom.parts) AS part FROM c WHERE geom IS NOT NULL AND geom.srid = 5016),
e AS (SELECT id, elevation, unnest([part[1][1], part[len(part)][len(part[len(part)])]]) AS v FROM p),
d AS (SELECT DISTINCT id, elevation, v.x AS x, v.y AS y FROM e WHERE v.x IS NOT NULL AND v.y IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, a.x, a.y, a.elevation AS elevation_a, b.elevation AS elevation_b
FROM d a JOIN d b ON a.x = b.x AND a.y = b.y AND a.id < b.id AND a.elevation IS DISTINCT FROM b.elevation
