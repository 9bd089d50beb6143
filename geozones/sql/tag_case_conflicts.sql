-- Current elements whose tag keys collide when case is ignored.
WITH latest AS (
  SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, edited_at FROM osm_elements
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, source_file ASC) = 1
), current AS (SELECT * FROM latest WHERE visible),
keys AS (SELECT element_type, element_id, unnest(tags).key AS key FROM current WHERE tags IS NOT NULL)
SELECT element_type, element_id, lower(key) AS key_lower, count(DISTINCT key)::INTEGER AS n_keys
FROM keys GROUP BY element_type, element_id, lower(key) HAVING count(DISTINCT key) >= 2
