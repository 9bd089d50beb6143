-- Current nodes listed by two or more road ways.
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
), current AS (SELECT * FROM latest WHERE visible), roads AS (
  SELECT element_id AS way_id, list_filter(tags, lambda t: t.key = 'highway')[1].value AS highway, len(node_refs)::INTEGER AS n_members, node_refs
  FROM current WHERE element_type = 'way' AND node_refs IS NOT NULL
    AND coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway'), true), false)
), junctions AS (
  SELECT p.node_id, n.lat, n.lon, p.n_ways, (p.node_id IN (SELECT element_id FROM signal_points)) AS is_signal
  FROM (SELECT node_id, count(DISTINCT way_id) AS n_ways FROM (SELECT way_id, unnest(node_refs) AS node_id FROM roads) GROUP BY node_id
        HAVING count(DISTINCT way_id) >= 2) p
  JOIN current n ON n.element_type = 'node' AND n.element_id = p.node_id AND (n.lat IS NOT NULL AND n.lon IS NOT NULL AND NOT isnan(n.lat) AND NOT isnan(n.lon) AND n.lat BETWEEN -90 AND 90 AND n.lon BETWEEN -180 AND 180)
)
SELECT * FROM junctions
