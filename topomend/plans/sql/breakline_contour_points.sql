-- Contact points of every breakline with the contours.
-- Brute force: every pair of segments with overlapping boxes, the same exact tests.
WITH f AS (SELECT id, geom FROM breaklines WHERE geom IS NOT NULL AND geom.srid = 5016),
fr AS (SELECT id, unnest(flatten(geom.parts)) AS r FROM f),
fs AS (
  SELECT id, r[i].x AS x0, r[i].y AS y0, r[i + 1].x AS x1, r[i + 1].y AS y1
  FROM (SELECT id, r, unnest(range(1, len(r))) AS i FROM fr)
),
c AS (SELECT id, geom, geom.parts[1][1][1].z AS cz FROM contours WHERE geom IS NOT NULL AND geom.srid = 5016),
cr AS (SELECT id, cz, unnest(flatten(geom.parts)) AS r FROM c),
cs AS (
  SELECT id, cz, r[i].x AS x0, r[i].y AS y0, r[i + 1].x AS x1, r[i + 1].y AS y1
  FROM (SELECT id, cz, r, unnest(range(1, len(r))) AS i FROM cr)
),
o AS (
  SELECT a.id AS fid, b.id AS cid, b.cz,
         a.x0 AS ax0, a.y0 AS ay0, a.x1 AS ax1, a.y1 AS ay1,
         b.x0 AS bx0, b.y0 AS by0, b.x1 AS bx1, b.y1 AS by1,
         (b.x1 - b.x0) * (a.y0 - b.y0) - (b.y1 - b.y0) * (a.x0 - b.x0) AS d1,
         (b.x1 - b.x0) * (a.y1 - b.y0) - (b.y1 - b.y0) * (a.x1 - b.x0) AS d2,
         (a.x1 - a.x0) * (b.y0 - a.y0) - (a.y1 - a.y0) * (b.x0 - a.x0) AS d3,
         (a.x1 - a.x0) * (b.y1 - a.y0) - (a.y1 - a.y0) * (b.x1 - a.x0) AS d4
  FROM fs a JOIN cs b
    ON least(a.x0, a.x1) <= greatest(b.x0, b.x1) AND least(b.x0, b.x1) <= greatest(a.x0, a.x1)
   AND least(a.y0, a.y1) <= greatest(b.y0, b.y1) AND least(b.y0, b.y1) <= greatest(a.y0, a.y1)
),
pts AS (
  SELECT fid, cid, cz, ax0 + (d1 / (d1 - d2)) * (ax1 - ax0) AS x, ay0 + (d1 / (d1 - d2)) * (ay1 - ay0) AS y
  FROM o WHERE ((d1 > 0 AND d2 < 0) OR (d1 < 0 AND d2 > 0)) AND ((d3 > 0 AND d4 < 0) OR (d3 < 0 AND d4 > 0))
  UNION ALL
  SELECT fid, cid, cz, ax0, ay0 FROM o
  WHERE d1 = 0 AND ax0 BETWEEN least(bx0, bx1) AND greatest(bx0, bx1) AND ay0 BETWEEN least(by0, by1) AND greatest(by0, by1)
  UNION ALL
  SELECT fid, cid, cz, ax1, ay1 FROM o
  WHERE d2 = 0 AND ax1 BETWEEN least(bx0, bx1) AND greatest(bx0, bx1) AND ay1 BETWEEN least(by0, by1) AND greatest(by0, by1)
  UNION ALL
  SELECT fid, cid, cz, bx0, by0 FROM o
  WHERE d3 = 0 AND bx0 BETWEEN least(ax0, ax1) AND greatest(ax0, ax1) AND by0 BETWEEN least(ay0, ay1) AND greatest(ay0, ay1)
  UNION ALL
  SELECT fid, cid, cz, bx1, by1 FROM o
  WHERE d4 = 0 AND bx1 BETWEEN least(ax0, ax1) AND greatest(ax0, ax1) AND by1 BETWEEN least(ay0, ay1) AND greatest(ay0, ay1)
)
SELECT fid AS feature_id, cid AS contour_id, x, y, min(cz) AS z
FROM pts
GROUP BY fid, cid, x, y
