-- Current state of every element, deleted ones dropped.
WITH latest AS (
  SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, edited_at FROM osm_elements
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, source_file ASC) = 1
), current AS (SELECT * FROM latest WHERE visible)
SELECT element_type, element_id, version, lat, lon, node_refs, tags, edited_at FROM current
