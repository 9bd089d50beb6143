-- One row per element version from its smallest source file, with copy counts.
SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, changeset_id, uid, user_name, edited_at,
  count(*) OVER (PARTITION BY element_type, element_id, version) AS n_copies, source_file AS first_file
FROM osm_elements
QUALIFY row_number() OVER (PARTITION BY element_type, element_id, version ORDER BY source_file) = 1
