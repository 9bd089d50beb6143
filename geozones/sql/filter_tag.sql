-- Bulk rows tagged highway=traffic_signals exactly.
SELECT element_id, element_type, version, source_file, 'traffic_signals' AS tag_value
FROM osm_elements
WHERE coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway' AND t.value = 'traffic_signals'), true), false)
