-- Rings of every water polygon: closure, length along the stored vertices, and shoelace area
-- (closing the ring, relative to its first vertex; positive when counter-clockwise).
WITH p AS (SELECT id, geom, generate_subscripts(geom.parts, 1) AS pi FROM water_areas WHERE geom IS NOT NULL),
r AS (SELECT id, pi, generate_subscripts(geom.parts[pi], 1) AS ri, geom FROM p),
g AS (SELECT id, pi, ri, geom.parts[pi][ri] AS r FROM r),
k AS (SELECT id, pi, ri, r, list_concat(r, [r[1]]) AS rc FROM g)
SELECT id, CAST(pi - 1 AS INTEGER) AS part, CAST(ri - 1 AS INTEGER) AS ring, CAST(len(r) AS INTEGER) AS n_vertices,
       coalesce(len(r) > 0 AND r[1].x = r[len(r)].x AND r[1].y = r[len(r)].y, false) AS closed,
       coalesce(list_sum(list_transform(range(1, len(r)), lambda i: sqrt((r[i + 1].x - r[i].x) * (r[i + 1].x - r[i].x)
                                                                     + (r[i + 1].y - r[i].y) * (r[i + 1].y - r[i].y)))), 0.0) AS length,
       coalesce(list_sum(list_transform(range(1, len(rc)), lambda i: (rc[i].x - r[1].x) * (rc[i + 1].y - r[1].y)
                                                                   - (rc[i + 1].x - r[1].x) * (rc[i].y - r[1].y))) / 2.0, 0.0) AS signed_area
FROM k
