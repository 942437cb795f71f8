-- Road centrelines and contours whose closed 2D bounding boxes overlap or touch.
WITH s AS (
  SELECT id, list_min(list_transform(flatten(flatten(geom.parts)), lambda v: v.x)) AS minx,
         list_max(list_transform(flatten(flatten(geom.parts)), lambda v: v.x)) AS maxx,
         list_min(list_transform(flatten(flatten(geom.parts)), lambda v: v.y)) AS miny,
         list_max(list_transform(flatten(flatten(geom.parts)), lambda v: v.y)) AS maxy
  FROM road_segments WHERE geom IS NOT NULL
),
c AS (
  SELECT id, list_min(list_transform(flatten(flatten(geom.parts)), lambda v: v.x)) AS minx,
         list_max(list_transform(flatten(flatten(geom.parts)), lambda v: v.x)) AS maxx,
         list_min(list_transform(flatten(flatten(geom.parts)), lambda v: v.y)) AS miny,
         list_max(list_transform(flatten(flatten(geom.parts)), lambda v: v.y)) AS maxy
  FROM contours WHERE geom IS NOT NULL
)
SELECT DISTINCT s.id AS segment_id, c.id AS contour_id
FROM s JOIN c ON s.minx <= c.maxx AND c.minx <= s.maxx AND s.miny <= c.maxy AND c.miny <= s.maxy
