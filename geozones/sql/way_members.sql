-- Every current way's members resolved to current node positions.
WITH latest AS (
  SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, edited_at FROM osm_elements
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, source_file ASC) = 1
), current AS (SELECT * FROM latest WHERE visible), members AS (
  SELECT w.element_id AS way_id, (m.pos - 1)::INTEGER AS pos, m.node_id, n.lat, n.lon
  FROM current w,
    LATERAL (SELECT unnest(w.node_refs) AS node_id, generate_subscripts(w.node_refs, 1) AS pos) m
    LEFT JOIN current n ON n.element_type = 'node' AND n.element_id = m.node_id
  WHERE w.element_type = 'way' AND w.node_refs IS NOT NULL
)
SELECT * FROM members
