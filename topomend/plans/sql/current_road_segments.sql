-- The current row of each centreline id: still valid first, then the latest
-- valid_from, then the smallest position and type (nulls last).
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY (valid_to IS NULL) DESC, valid_from DESC,
             vertical_position ASC NULLS LAST, segment_type ASC NULLS LAST) AS rn
  FROM road_segments
),
v AS (SELECT id, count(DISTINCT valid_from) AS nv FROM road_segments GROUP BY id)
SELECT r.id, r.valid_from, r.valid_to, r.vertical_position, r.segment_type, CAST(v.nv AS INTEGER) AS n_versions
FROM r JOIN v USING (id)
WHERE r.rn = 1
