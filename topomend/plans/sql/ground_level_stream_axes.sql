-- Stream centreline rows at ground level: the code is exactly '0'.
SELECT id, vertical_position, stream_name, parish
FROM stream_axes
WHERE vertical_position = '0'
