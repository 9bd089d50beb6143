-- Bulk rows inside the study box R00, edges included.
SELECT e.element_id, e.element_type, e.version, e.lat, e.lon
FROM osm_elements e, (SELECT * FROM regions WHERE region_code = 'R00') r
WHERE e.lat IS NOT NULL AND e.lon IS NOT NULL AND NOT isnan(e.lat) AND NOT isnan(e.lon)
  AND e.lat >= r.south AND e.lat <= r.north AND e.lon >= r.west AND e.lon <= r.east
