-- Distinct culvert rows (structure type exactly '6') with their geometry kind.
SELECT DISTINCT id, geom.kind AS kind, parish
FROM structures
WHERE structure_type = '6'
