-- Zoom-14 cells with the count of their 3 x 3 neighbourhood.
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
cells AS (SELECT CAST(least(greatest(floor((longitude + 180.0) / 360.0 * 16384), 0), 16384 - 1) AS INTEGER) AS x, CAST(least(greatest(floor((1.0 - ln(tan(radians(least(greatest(latitude, -85.0511), 85.0511))) + 1.0 / cos(radians(least(greatest(latitude, -85.0511), 85.0511)))) / pi()) / 2.0 * 16384), 0), 16384 - 1) AS INTEGER) AS y, count(*) AS n_points FROM signal_points GROUP BY ALL)
SELECT a.x, a.y, a.n_points, sum(b.n_points)::BIGINT AS n_neighbourhood
FROM cells a JOIN cells b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
GROUP BY a.x, a.y, a.n_points
