-- Raw highway values on current nodes with their normalised form.
WITH latest AS (
  SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, edited_at FROM osm_elements
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, source_file ASC) = 1
), current AS (SELECT * FROM latest WHERE visible),
v AS (SELECT list_filter(tags, lambda t: t.key = 'highway')[1].value AS raw_value FROM current
      WHERE element_type = 'node' AND coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway'), true), false))
SELECT raw_value, lower(trim(nfc_normalize(raw_value))) AS normalized, count(*) AS n_nodes,
  coalesce(raw_value = lower(trim(nfc_normalize(raw_value))), false) AS is_exact
FROM v GROUP BY raw_value
