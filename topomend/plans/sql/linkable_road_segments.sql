-- Centreline rows that may be linked to edges: any non-null type except '6' and '7'.
SELECT DISTINCT id, valid_from, segment_type
FROM road_segments
WHERE segment_type IS NOT NULL AND segment_type NOT IN ('6', '7')
