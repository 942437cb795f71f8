-- Stored values of the coded attributes, with row counts and code-list membership.
SELECT 'contours' AS table_name, 'contour_type' AS column_name, contour_type AS value, count(*) AS n_rows,
       coalesce(contour_type IN ('1', '2'), false) AS known
FROM contours GROUP BY contour_type
UNION ALL
SELECT 'road_segments', 'vertical_position', vertical_position, count(*),
       coalesce(vertical_position IN ('-1', '0', '1'), false)
FROM road_segments GROUP BY vertical_position
UNION ALL
SELECT 'road_segments', 'segment_type', segment_type, count(*),
       coalesce(segment_type IN ('1', '2', '3', '4', '5', '6', '7'), false)
FROM road_segments GROUP BY segment_type
UNION ALL
SELECT 'stream_axes', 'vertical_position', vertical_position, count(*),
       coalesce(vertical_position IN ('-1', '0', '1'), false)
FROM stream_axes GROUP BY vertical_position
UNION ALL
SELECT 'structures', 'structure_type', structure_type, count(*),
       coalesce(structure_type IN ('1', '2', '3', '4', '5', '6'), false)
FROM structures GROUP BY structure_type
