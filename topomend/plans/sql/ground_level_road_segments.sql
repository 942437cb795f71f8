-- Road centreline rows at ground level: the code is exactly '0'.
SELECT id, vertical_position, segment_type, parish, valid_from
FROM road_segments
WHERE vertical_position = '0'
