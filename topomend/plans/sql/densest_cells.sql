-- The 1 km cells holding the most vertices over all layers, ties at the cut kept.
WITH v AS (
  SELECT unnest(flatten(flatten(geom.parts))) AS p FROM contours WHERE geom IS NOT NULL
  UNION ALL
  SELECT unnest(flatten(flatten(geom.parts))) AS p FROM road_segments WHERE geom IS NOT NULL
  UNION ALL
  SELECT unnest(flatten(flatten(geom.parts))) AS p FROM road_edges WHERE geom IS NOT NULL
  UNION ALL
  SELECT unnest(flatten(flatten(geom.parts))) AS p FROM breaklines WHERE geom IS NOT NULL
  UNION ALL
  SELECT unnest(flatten(flatten(geom.parts))) AS p FROM stream_axes WHERE geom IS NOT NULL
  UNION ALL
  SELECT unnest(flatten(flatten(geom.parts))) AS p FROM water_areas WHERE geom IS NOT NULL
  UNION ALL
  SELECT unnest(flatten(flatten(geom.parts))) AS p FROM structures WHERE geom IS NOT NULL
),
c AS (
  SELECT CAST(floor(p.x / 1000) AS BIGINT) AS cx, CAST(floor(p.y / 1000) AS BIGINT) AS cy, count(*) AS n_vertices
  FROM v GROUP BY 1, 2
),
cut AS (SELECT min(n_vertices) AS m FROM (SELECT n_vertices FROM c ORDER BY n_vertices DESC LIMIT 20))
SELECT cx, cy, n_vertices, CAST(rank() OVER (ORDER BY n_vertices DESC) AS INTEGER) AS rank
FROM c WHERE n_vertices >= (SELECT m FROM cut)
