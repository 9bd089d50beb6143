-- Live nodes after applying the change feed to the bulk node state.
WITH c AS (
  SELECT element_id, version, lat, lon, tags, edited_at, 0 AS is_change, NULL::TIMESTAMPTZ AS received_at,
    NULL::BIGINT AS change_seq, source_file, coalesce(visible, false) AS live
  FROM osm_elements WHERE element_type = 'node'
  UNION ALL
  SELECT element_id, version, lat, lon, tags, edited_at, 1, received_at, change_seq, NULL, action <> 'delete'
  FROM node_changes WHERE element_type = 'node'
), w AS (
  SELECT * FROM c QUALIFY row_number() OVER (
    PARTITION BY element_id ORDER BY version DESC, is_change DESC, received_at DESC NULLS LAST,
      change_seq DESC NULLS LAST, source_file ASC NULLS LAST) = 1
)
SELECT element_id, version, lat, lon, tags, edited_at FROM w WHERE live
