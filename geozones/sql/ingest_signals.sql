-- Current, visible traffic-signal nodes inside the study box R00, as landed.
WITH cur AS (
  SELECT element_id, visible, lat, lon, tags FROM osm_elements WHERE element_type = 'node'
  QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY version DESC, source_file ASC) = 1
), box AS (SELECT * FROM regions WHERE region_code = 'R00')
SELECT 'node' AS element_type, element_id, lat, lon, map_from_entries(tags) AS tags
FROM cur, box
WHERE visible
  AND coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway' AND t.value = 'traffic_signals'), true), false)
  AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND lat BETWEEN box.south AND box.north AND lon BETWEEN box.west AND box.east
