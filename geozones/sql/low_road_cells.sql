-- Zoom-12 cells whose road length is at or below the 25th percentile of cells with roads.
WITH cur AS (
  SELECT element_id, visible, lat, lon,
    coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway' AND t.value = 'traffic_signals'), true), false) AS is_signal
  FROM osm_elements WHERE element_type = 'node'
  QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY version DESC, source_file ASC) = 1
), signal_points AS (
  SELECT element_id, lat AS latitude, lon AS longitude FROM cur
  WHERE visible AND is_signal AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), latest AS (
  SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, edited_at FROM osm_elements
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, source_file ASC) = 1
), current AS (SELECT * FROM latest WHERE visible), members AS (
  SELECT w.element_id AS way_id, (m.pos - 1)::INTEGER AS pos, m.node_id, n.lat, n.lon
  FROM current w,
    LATERAL (SELECT unnest(w.node_refs) AS node_id, generate_subscripts(w.node_refs, 1) AS pos) m
    LEFT JOIN current n ON n.element_type = 'node' AND n.element_id = m.node_id
  WHERE w.element_type = 'way' AND w.node_refs IS NOT NULL
), roads AS (
  SELECT element_id AS way_id, list_filter(tags, lambda t: t.key = 'highway')[1].value AS highway, len(node_refs)::INTEGER AS n_members, node_refs
  FROM current WHERE element_type = 'way' AND node_refs IS NOT NULL
    AND coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway'), true), false)
), segments AS (
  SELECT a.way_id, a.pos, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
    (2 * 6371008.8 * asin(sqrt(least(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2), 1.0)))) AS length_m
  FROM members a JOIN members b ON b.way_id = a.way_id AND b.pos = a.pos + 1
  WHERE a.way_id IN (SELECT way_id FROM roads) AND (a.lat IS NOT NULL AND a.lon IS NOT NULL AND NOT isnan(a.lat) AND NOT isnan(a.lon) AND a.lat BETWEEN -90 AND 90 AND a.lon BETWEEN -180 AND 180) AND (b.lat IS NOT NULL AND b.lon IS NOT NULL AND NOT isnan(b.lat) AND NOT isnan(b.lon) AND b.lat BETWEEN -90 AND 90 AND b.lon BETWEEN -180 AND 180)
),
r AS (SELECT CAST(least(greatest(floor((((lon1 + lon2) / 2) + 180.0) / 360.0 * 4096), 0), 4096 - 1) AS INTEGER) AS x, CAST(least(greatest(floor((1.0 - ln(tan(radians(least(greatest(((lat1 + lat2) / 2), -85.0511), 85.0511))) + 1.0 / cos(radians(least(greatest(((lat1 + lat2) / 2), -85.0511), 85.0511)))) / pi()) / 2.0 * 4096), 0), 4096 - 1) AS INTEGER) AS y, sum(length_m) AS road_m FROM segments GROUP BY ALL),
s AS (SELECT CAST(least(greatest(floor((longitude + 180.0) / 360.0 * 4096), 0), 4096 - 1) AS INTEGER) AS x, CAST(least(greatest(floor((1.0 - ln(tan(radians(least(greatest(latitude, -85.0511), 85.0511))) + 1.0 / cos(radians(least(greatest(latitude, -85.0511), 85.0511)))) / pi()) / 2.0 * 4096), 0), 4096 - 1) AS INTEGER) AS y, count(*) AS n_signals FROM signal_points GROUP BY ALL),
c AS (SELECT r.x, r.y, r.road_m, coalesce(s.n_signals, 0) AS n_signals FROM r LEFT JOIN s ON r.x = s.x AND r.y = s.y WHERE r.road_m > 0),
t AS (SELECT quantile_cont(road_m, 0.25) AS threshold FROM c)
SELECT x, y, road_m, n_signals, threshold FROM c, t WHERE road_m <= threshold
