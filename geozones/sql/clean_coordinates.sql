-- Node rows with possible WGS84 positions.
SELECT element_id, version, lat AS latitude, lon AS longitude FROM osm_elements
WHERE element_type = 'node' AND (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
