-- Road edge vertices rounded to the 0.001 grid (halves to even, Z kept), consecutive repeats of one
-- XY collapsed to the first, parts left with fewer than 2 vertices dropped and the rest renumbered.
WITH p1 AS (SELECT id, geom, generate_subscripts(geom.parts, 1) AS pi FROM road_edges WHERE geom IS NOT NULL),
p2 AS (
  SELECT id, pi, list_transform(flatten(geom.parts[pi]), lambda v: {'x': round_even(v.x * 1000, 0) / 1000,
                                                                  'y': round_even(v.y * 1000, 0) / 1000, 'z': v.z}) AS rv
  FROM p1
),
p3 AS (SELECT id, pi, list_filter(rv, lambda v, i: i = 1 OR v.x <> rv[i - 1].x OR v.y <> rv[i - 1].y) AS dv FROM p2),
p4 AS (SELECT id, dv, row_number() OVER (PARTITION BY id ORDER BY pi) - 1 AS part FROM p3 WHERE len(dv) >= 2),
v AS (SELECT id, part, dv, generate_subscripts(dv, 1) AS i FROM p4)
SELECT id, CAST(part AS INTEGER) AS part, CAST(i - 1 AS INTEGER) AS pos, dv[i].x AS x, dv[i].y AS y, dv[i].z AS z
FROM v
