-- Node edits per zoom-12 cell beside the current signal count.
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
m AS (SELECT * FROM node_changes QUALIFY row_number() OVER (PARTITION BY change_seq) = 1),
e AS (
  SELECT CAST(least(greatest(floor((lon + 180.0) / 360.0 * 4096), 0), 4096 - 1) AS INTEGER) AS x, CAST(least(greatest(floor((1.0 - ln(tan(radians(least(greatest(lat, -85.0511), 85.0511))) + 1.0 / cos(radians(least(greatest(lat, -85.0511), 85.0511)))) / pi()) / 2.0 * 4096), 0), 4096 - 1) AS INTEGER) AS y, count(*) AS n_edits, count(DISTINCT element_id) AS n_elements
  FROM m WHERE element_type = 'node' AND action IN ('create', 'modify')
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  GROUP BY ALL
),
s AS (SELECT CAST(least(greatest(floor((longitude + 180.0) / 360.0 * 4096), 0), 4096 - 1) AS INTEGER) AS x, CAST(least(greatest(floor((1.0 - ln(tan(radians(least(greatest(latitude, -85.0511), 85.0511))) + 1.0 / cos(radians(least(greatest(latitude, -85.0511), 85.0511)))) / pi()) / 2.0 * 4096), 0), 4096 - 1) AS INTEGER) AS y, count(*) AS n_signals FROM signal_points GROUP BY ALL)
SELECT coalesce(e.x, s.x) AS x, coalesce(e.y, s.y) AS y, coalesce(e.n_edits, 0) AS n_edits,
  coalesce(e.n_elements, 0) AS n_elements, coalesce(s.n_signals, 0) AS n_signals
FROM e FULL OUTER JOIN s ON e.x = s.x AND e.y = s.y
