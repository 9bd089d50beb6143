-- Signals inside every complete region box.
WITH cur AS (
  SELECT element_id, visible, lat, lon,
    coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway' AND t.value = 'traffic_signals'), true), false) AS is_signal
  FROM osm_elements WHERE element_type = 'node'
  QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY version DESC, source_file ASC) = 1
), signal_points AS (
  SELECT element_id, lat AS latitude, lon AS longitude FROM cur
  WHERE visible AND is_signal AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
r AS (SELECT * FROM regions WHERE south IS NOT NULL AND west IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL)
SELECT r.region_code, count(p.element_id) AS n_signals
FROM r LEFT JOIN signal_points p ON p.latitude BETWEEN r.south AND r.north AND p.longitude BETWEEN r.west AND r.east
GROUP BY r.region_code
