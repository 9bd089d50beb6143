-- Signal pairs within two metres.
WITH cur AS (
  SELECT element_id, visible, lat, lon,
    coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway' AND t.value = 'traffic_signals'), true), false) AS is_signal
  FROM osm_elements WHERE element_type = 'node'
  QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY version DESC, source_file ASC) = 1
), signal_points AS (
  SELECT element_id, lat AS latitude, lon AS longitude FROM cur
  WHERE visible AND is_signal AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT a.element_id AS a_id, b.element_id AS b_id, (2 * 6371008.8 * asin(sqrt(least(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2), 1.0)))) AS distance_m
FROM signal_points a JOIN signal_points b ON a.element_id < b.element_id
  AND abs(a.latitude - b.latitude) < 0.001 AND abs(a.longitude - b.longitude) < 0.001
WHERE (2 * 6371008.8 * asin(sqrt(least(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2), 1.0)))) <= 2.0
