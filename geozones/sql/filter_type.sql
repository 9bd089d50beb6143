-- Bulk rows of type exactly 'node'.
SELECT * FROM osm_elements WHERE element_type = 'node'
