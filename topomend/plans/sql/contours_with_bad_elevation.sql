-- Contours whose first vertex has no Z or whose other vertices' Z differ from it.
WITH r AS (
  SELECT DISTINCT ON (id) id, flatten(flatten(geom.parts)) AS vs FROM contours WHERE geom IS NOT NULL
),
v AS (SELECT id, generate_subscripts(vs, 1) AS i, vs FROM r),
e AS (SELECT id, i, vs[i].z AS z, vs[1].z AS first_z FROM v),
o AS (SELECT * FROM e WHERE i > 1),
n AS (
  SELECT id, CAST(sum(CASE WHEN first_z IS NULL OR z IS NULL OR z <> first_z THEN 1 ELSE 0 END) AS INTEGER) AS n_other
  FROM o GROUP BY id
),
f AS (SELECT id, z, count(*) AS c FROM o WHERE z IS NOT NULL GROUP BY id, z),
m AS (
  SELECT id, z AS other_z FROM (
    SELECT id, z, row_number() OVER (PARTITION BY id ORDER BY c DESC, z ASC) AS rn FROM f
  ) WHERE rn = 1
),
fz AS (SELECT DISTINCT id, first_z FROM e)
SELECT fz.id, fz.first_z, m.other_z, CAST(coalesce(n.n_other, 0) AS INTEGER) AS n_other
FROM fz LEFT JOIN n USING (id) LEFT JOIN m USING (id)
WHERE fz.first_z IS NULL OR coalesce(n.n_other, 0) > 0
