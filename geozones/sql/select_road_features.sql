-- Current road-infrastructure nodes in R00 and the current ways touching it.
WITH latest AS (
  SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, edited_at FROM osm_elements
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, source_file ASC) = 1
), current AS (SELECT * FROM latest WHERE visible),
box AS (SELECT * FROM regions WHERE region_code = 'R00'),
keyed AS (
  SELECT *, coalesce(list_contains(list_transform(tags, lambda t: t.key IN ('highway', 'traffic_signals', 'traffic_sign')), true), false) AS has_key
  FROM current
),
in_box AS (
  SELECT k.* FROM keyed k, box b WHERE k.element_type = 'node' AND k.lat IS NOT NULL AND k.lon IS NOT NULL
    AND NOT isnan(k.lat) AND NOT isnan(k.lon) AND k.lat BETWEEN b.south AND b.north AND k.lon BETWEEN b.west AND b.east
)
SELECT element_type, element_id, version FROM in_box WHERE has_key
UNION ALL
SELECT w.element_type, w.element_id, w.version FROM keyed w
WHERE w.element_type = 'way' AND w.has_key
  AND EXISTS (SELECT 1 FROM (SELECT unnest(w.node_refs) AS node_id) m JOIN in_box n ON n.element_id = m.node_id)
