-- Signal density cells at zooms 6 to 16.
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
z AS (SELECT unnest([6, 8, 10, 12, 14, 16]) AS zoom)
SELECT zoom::INTEGER AS zoom, CAST(least(greatest(floor((longitude + 180.0) / 360.0 * pow(2, zoom)), 0), pow(2, zoom) - 1) AS INTEGER) AS x, CAST(least(greatest(floor((1.0 - ln(tan(radians(least(greatest(latitude, -85.0511), 85.0511))) + 1.0 / cos(radians(least(greatest(latitude, -85.0511), 85.0511)))) / pi()) / 2.0 * pow(2, zoom)), 0), pow(2, zoom) - 1) AS INTEGER) AS y, count(*) AS n_points
FROM signal_points, z GROUP BY ALL
